"""Row-by-row builder for a directory of small Parquet tables. All data is synthetic."""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clausegrid.sources import schemas

START_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)
LOG_TABLES = (
    schemas.REQUEST_LOG,
    schemas.STREAM_EVENTS,
    schemas.CHANGE_LOG,
    schemas.TOOL_RESULTS,
)
INPUT_TABLES = (
    *schemas.STORED_TABLES,
    *LOG_TABLES,
    schemas.LIST_SEARCHES,
    schemas.HTML_PAGES,
)

_DEFAULTS = {
    schemas.PROFILES: {
        "tier": "free",
        "message_credits_used": 0,
        "credits_reset_date": START_TIME,
    },
    schemas.PROJECTS: {"name": "Matter", "shared_with": []},
    schemas.FOLDERS: {"project_id": "p", "name": "Folder"},
    schemas.DOCUMENTS: {
        "filename": "a.docx",
        "file_type": "docx",
        "size_bytes": 1,
        "status": "ready",
    },
    schemas.VERSIONS: {
        "storage_path": "a.docx",
        "source": "upload",
        "version_number": 1,
    },
    schemas.EDITS: {
        "change_id": "c",
        "deleted_text": "",
        "inserted_text": "",
        "status": "pending",
    },
    schemas.WORKFLOWS: {"title": "Template", "type": "tabular", "is_system": False},
    schemas.REVIEWS: {"shared_with": []},
    schemas.CELLS: {
        "review_id": "r",
        "document_id": "d",
        "column_index": 0,
        "status": "pending",
    },
    schemas.MESSAGES: {"chat_id": "c", "role": "user"},
}


def at_minute(minutes):
    return START_TIME + timedelta(minutes=minutes)


def column(index, name="Term", answer_format=None, tags=None):
    return {
        "index": index,
        "name": name,
        "prompt": f"What about {name}?",
        "format": answer_format,
        "tags": tags,
    }


class Dataset:
    """Test dataset builder that fills in defaults for required columns. The owner defaults to "ann"."""

    def __init__(self, folder):
        self.path = str(folder)
        self.rows = defaultdict(list)
        self._numbers = count(1)

    def add(self, table, key=None, **values):
        row = {
            "user_id": "ann",
            "created_at": START_TIME,
            "updated_at": START_TIME,
            **_DEFAULTS.get(table, {}),
            **values,
        }
        row[table.key[0]] = (
            f"{table.name}-{next(self._numbers)}" if key is None else key
        )
        self.rows[table].append(row)
        return row

    def document(self, document_id, content=None, pages=None, **values):
        """Add a document with a single version, "<id>-v1", containing file content or PDF page text."""
        page_items = None if pages is None else [[page] for page in pages]
        version_fields = {
            "storage_path": f"{document_id}.{'docx' if pages is None else 'pdf'}",
            "page_items": page_items,
        }
        self.add(
            schemas.VERSIONS,
            f"{document_id}-v1",
            document_id=document_id,
            content=content,
            **version_fields,
        )
        return self.add(
            schemas.DOCUMENTS,
            document_id,
            current_version_id=f"{document_id}-v1",
            **values,
        )

    def request(
        self, action, target_id=None, body=None, log=schemas.REQUEST_LOG, **values
    ):
        """Append a request after all earlier ones and return its ID."""
        request_id = next(self._numbers)
        payload = body if body is None or isinstance(body, str) else json.dumps(body)
        values = {"ts": at_minute(request_id), **values}
        self.add(
            log, request_id, action=action, target_id=target_id, body=payload, **values
        )
        return request_id

    def change(self, action, target_id=None, body=None, **values):
        """Append a request to the catalog change log and return its ID."""
        return self.request(action, target_id, body, schemas.CHANGE_LOG, **values)

    def stream(self, channel, target_id, *events, **values):
        """Add an event stream and return its rows. Each event is a text chunk or a dict of column values."""
        stream_id = next(self._numbers)
        common_fields = {"channel": channel, "target_id": target_id, **values}
        normalized_events = (
            {"event_type": "content_delta", "text": e} if isinstance(e, str) else e
            for e in events
        )
        return [
            self.add(
                schemas.STREAM_EVENTS,
                stream_id,
                **{"seq": seq, "ts": at_minute(seq), **common_fields, **event},
            )
            for seq, event in enumerate(normalized_events)
        ]

    def write(self):
        """Flush the rows added since the last call to a new part file per table and return the dataset path."""
        for table in INPUT_TABLES:
            folder = Path(self.path, f"{table.name}.parquet")
            if self.rows[table] or not folder.exists():
                folder.mkdir(parents=True, exist_ok=True)
                arrow_table = pa.Table.from_pylist(
                    self.rows.pop(table),
                    to_arrow_schema(StructType.fromDDL(table.schema)),
                )
                pq.write_table(
                    arrow_table, folder / f"part-{next(self._numbers):06d}.parquet"
                )
        return self.path
