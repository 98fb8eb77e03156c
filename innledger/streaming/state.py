"""Serialize many small rows into one compressed value per state key, avoiding Spark's per-row conversion."""

import json
import zlib
from collections.abc import Iterable

from pyspark.sql.streaming.state import GroupState

PACKED_STATE_SCHEMA = "packed binary"


def write_state_rows(state: GroupState, rows: Iterable[tuple]) -> None:
    """Overwrite the state with ``rows``, which are tuples of integers and strings."""
    state.update(
        (
            zlib.compress(
                json.dumps(list(zip(*rows)), separators=",:").encode(), level=1
            ),
        )
    )


def read_state_rows(state: GroupState) -> list[tuple]:
    return list(zip(*json.loads(zlib.decompress(state.get[0])))) if state.exists else []
