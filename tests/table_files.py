"""Input tables written as folders of Parquet files, one file per batch."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.sources.schemas import INPUTS
from tests.rows import account, intent


def _as_arrow_value(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        return {f.name: _as_arrow_value(v, f.dataType) for f, v in zip(dtype.fields, value)}
    if isinstance(dtype, T.ArrayType):
        return [_as_arrow_value(v, dtype.elementType) for v in value]
    return value


def write_part(name, rows, part):
    schema = INPUTS[name]
    records = [{f.name: _as_arrow_value(v, f.dataType) for f, v in zip(schema.fields, row)}
               for row in rows]
    arrow_schema = to_arrow_schema(schema, timestamp_utc=True)
    pq.write_table(pa.Table.from_pylist(records, schema=arrow_schema), part)


def write_table(folder, name, batches):
    """Write one table as a folder of files, one per batch, in modification order."""
    path = os.path.join(folder, f"{name}.parquet")
    os.makedirs(path, exist_ok=True)
    for i, rows in enumerate(batches):
        part = os.path.join(path, f"part-{i:03d}.parquet")
        write_part(name, rows, part)
        stamp = time.time() - 1000 + i
        os.utime(part, (stamp, stamp))


def write_tables(folder, acks, ups, tickets=((),)):
    """All input tables: one account, three trade ideas, and the given acks, updates and tickets."""
    write_table(folder, "accounts", [[account(7, "10000", 2.0, 3.0)]])
    intents = [intent(1, 7, "AAPL", "buy", 98.0, 100.0), intent(2, 7, "TSLA", "sell", 205.0, 200.0),
               intent(3, 7, "SPY1", "buy", 4.5, 5.0, True)]
    write_table(folder, "order_intents", [intents])
    for empty in ("chain_requests", "option_contracts", "broker_orders", "positions"):
        write_table(folder, empty, [[]])
    write_table(folder, "order_acks", acks)
    write_table(folder, "trade_updates", ups)
    write_table(folder, "ticket_lines", tickets)
