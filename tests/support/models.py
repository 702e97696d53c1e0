"""Made-up models that reply in the expected shape. They are closures, so that they travel to the workers by value."""

import json
import re


def quoting_model():
    """Answers each column with the sentence that starts at its name, cited on the page where that stands."""

    def reply(prompt):
        text = prompt.partition("<document>\n")[2]
        lines = []
        for index, name in re.findall(
            r'<question index="(-?\d+)">\nName: (.*)', prompt
        ):
            before, found, after = text.partition(name or "\0")
            page, quote = [1, *re.findall(r"## Page (\d+)", before)][
                -1
            ], found + after.partition(".")[0]
            summary = (
                f"{quote} [[page:{page}||quote:{quote}]]" if found else "Not Found"
            )
            lines.append(json.dumps({"column_index": int(index), "summary": summary}))
        return "\n".join(lines)

    return reply


def constant_model(text):
    return lambda _: text
