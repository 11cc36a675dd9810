"""Decode reporting API responses, which contain a list of headers and rows of positional cells.

JSON is parsed in Python over Arrow batches because no built-in parser is lossless: ``from_json``
converts numbers through a double, while ``parse_json`` does so for numbers with exponents and
rejects duplicate keys. Rows in a large body are converted to Arrow arrays in chunks, so they are
never all in memory as Python objects. All processing after parsing uses Spark expressions.
"""

from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.sources.exact_json import (
    Number,
    to_compact_json,
    parse_in_chunks,
    format_plain_number,
)

USABLE_STATUSES = ("ok", "empty")

_ENVELOPE_SCHEMA = """
    status string, num_rows bigint, headers array<string>, labels array<string>,
    data array<array<string>>"""
_STRING_LIST_TYPE = pa.list_(pa.string())
_METADATA_TYPE = pa.struct(
    [
        ("status", pa.string()),
        ("num_rows", pa.int64()),
        ("headers", _STRING_LIST_TYPE),
        ("labels", _STRING_LIST_TYPE),
    ]
)


def decode_envelopes(
    responses_df: DataFrame, *, with_data: bool = True, only: Collection[str] = ()
) -> DataFrame:
    """Decode each response's ``body`` into new columns. Also requires an ``http_status`` column.

    ``status`` is ``ok``, ``empty``, ``http_error``, ``malformed``, ``missing_headers`` or
    ``short_row``. ``num_rows``, ``headers`` and their display ``labels`` are set if the body has
    the expected structure. For usable responses, ``data`` holds each row's cells as strings, one
    per header, unless ``with_data`` is false. Cell values never affect the status. A non-empty
    ``only`` limits the headers, labels and cells returned, but the status still uses all headers.
    """

    @F.arrow_udf(_ENVELOPE_SCHEMA)
    def decode(bodies: pa.Array) -> pa.Array:
        return decode_bodies(bodies, with_data, only)

    is_http_ok = F.col("http_status") < 400
    # Mark the UDF nondeterministic so Spark does not reparse each body for every downstream filter.
    envelope = decode.asNondeterministic()(F.when(is_http_ok, F.col("body")))
    decoded_df = responses_df.withColumn("envelope", envelope).select(
        *responses_df.columns, "envelope.*"
    )
    return decoded_df.withColumn(
        "status", F.when(is_http_ok, F.col("status")).otherwise("http_error")
    )


def is_usable() -> Column:
    """Return whether a decoded response is valid, including valid responses with no rows."""
    return F.col("status").isin(*USABLE_STATUSES)


def last_header_index(headers: Column, name: Column) -> Column:
    """Return the zero-based index of the last header equal to ``name``, or null if absent."""
    reverse_position = F.nullif(F.array_position(F.reverse(headers), name), F.lit(0))
    return (F.size(headers) - reverse_position).cast("int")


def explode_data_rows(
    decoded_df: DataFrame, header_names: tuple[str, ...], *passthrough_cols: str
) -> DataFrame:
    """Explode ``data`` into rows of ``passthrough_cols``, ``row_no`` and the requested headers."""
    positions = F.array(
        *[last_header_index(F.col("headers"), F.lit(name)) for name in header_names]
    )
    indexed_df = decoded_df.select(
        *passthrough_cols, positions.alias("positions"), "data"
    )
    exploded_df = indexed_df.select(
        *passthrough_cols, "positions", F.posexplode("data").alias("row_no", "cells")
    )
    cells = [
        F.get("cells", F.col("positions")[i]).alias(name)
        for i, name in enumerate(header_names)
    ]
    return exploded_df.select(*passthrough_cols, "row_no", *cells)


def explode_data_records(decoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``data`` of any schema into ``row_no``, sorted distinct ``headers`` and ``cells``.

    A response with no data rows produces one row with a null ``row_no``.
    """
    header_names = F.array_sort(F.array_distinct("headers"))
    positions = F.transform(
        header_names, lambda name: last_header_index(F.col("headers"), name)
    )
    indexed_df = decoded_df.select(
        *passthrough_cols,
        header_names.alias("names"),
        positions.alias("positions"),
        "data"
    )
    exploded_df = indexed_df.select(
        "*", F.posexplode_outer("data").alias("row_no", "row")
    )
    cells = F.transform("positions", lambda position: F.get("row", position))
    return exploded_df.select(
        *passthrough_cols,
        "row_no",
        F.col("names").alias("headers"),
        cells.alias("cells")
    )


def decode_bodies(
    bodies: pa.Array, with_data: bool, only: Collection[str] = ()
) -> pa.StructArray:
    """Decode one batch of response bodies into the columns added by ``decode_envelopes``."""
    envelopes = [
        _decode_body(memoryview(body.as_buffer() or b""), with_data, only)
        for body in bodies
    ]
    data = [envelope.pop("data", None) for envelope in envelopes]
    rows = pa.ListArray.from_arrays(
        pa.array(
            accumulate((sum(map(len, chunks or ())) for chunks in data), initial=0),
            pa.int32(),
        ),
        pa.concat_arrays(
            [
                pa.array([], _STRING_LIST_TYPE),
                *(chunk for chunks in data for chunk in chunks or ()),
            ]
        ),
        mask=pa.array([chunks is None for chunks in data], pa.bool_()),
    )
    metadata_arrays = pa.array(envelopes, _METADATA_TYPE).flatten()
    field_names = [*(field.name for field in _METADATA_TYPE), "data"]
    return pa.StructArray.from_arrays([*metadata_arrays, rows], field_names)


def _decode_body(body: memoryview, with_data: bool, only: Collection[str]) -> dict:
    try:
        document, chunks = parse_in_chunks(body, "data")
        envelope = _build_envelope(document, chunks, with_data, only)
        # Consume any chunks not needed for the status to check that they are valid JSON.
        for _ in chunks:
            pass
    except ValueError:
        return {"status": "malformed"}
    return envelope


def _build_envelope(
    document: object, chunks: Iterator[list], with_data: bool, only: Collection[str]
) -> dict:
    if type(document) is not dict:
        return {"status": "malformed"}
    headers = document.get("headers")
    if headers is None:
        return {"status": "missing_headers"}
    if not _is_list_of(headers, str) or type(document.get("data")) is not list:
        return {"status": "malformed"}

    indices = [i for i, name in enumerate(headers) if not only or name in only]
    num_rows, has_short_row, data = 0, False, []
    for rows in chunks:
        if not _is_list_of(rows, list):
            return {"status": "malformed"}
        num_rows += len(rows)
        has_short_row = has_short_row or min(map(len, rows)) < len(headers)
        if with_data and not has_short_row:
            data.append(
                pa.array(
                    [_cells_to_strings(map(row.__getitem__, indices)) for row in rows],
                    _STRING_LIST_TYPE,
                )
            )

    headers = [headers[i] for i in indices]
    labels = document.get("pretty_headers")
    labels = map(labels.get, headers) if type(labels) is dict else [None] * len(headers)
    return {
        "status": "empty" if not num_rows else "short_row" if has_short_row else "ok",
        "num_rows": num_rows,
        "headers": _cells_to_strings(headers),
        "labels": _cells_to_strings(
            label if type(label) is str else None for label in labels
        ),
        "data": data if with_data and not has_short_row else None,
    }


def _is_list_of(value: object, item_type: type) -> bool:
    return type(value) is list and set(map(type, value)) <= {item_type}


def _cells_to_strings(cells: Iterable[object]) -> list[str | None]:
    return [
        (
            cell
            if cell is None or (type(cell) is str and cell.isascii())
            else _cell_to_string(cell)
        )
        for cell in cells
    ]


def _cell_to_string(cell: object) -> str:
    """Convert a cell to a string, replacing unpaired surrogates, which UTF-8 cannot encode."""
    if type(cell) is Number:
        return format_plain_number(cell)
    text = cell if type(cell) is str else to_compact_json(cell)
    return text.encode(errors="replace").decode()
