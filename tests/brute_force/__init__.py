"""Sequential Python reference implementations of each query. They share no code with the library.

Each public function in the domain modules is named after its query, takes a `World` and yields the expected rows.
"""
