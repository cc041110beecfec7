"""Bootstrap the store from existing per-state Parquet files so refreshes can run incrementally."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_filter, posexplode, transform_values

from orebook.functions.text import key_to_string, parse_integer
from orebook.plans.ingest.archives import read_stored_claim_fields
from orebook.plans.listings.staleness import file_inventory, list_stored_files
from orebook.plans.refresh.store import RegisterStore
from orebook.register import ARCHIVE_KEY, PROCESS_KEY, SOURCE_FIELDS, STATES
from orebook.runtime import distribute_work, materialize, scratch_scope
from orebook.sources.dbase import OTHER_FIELDS, as_other_field
from orebook.sources.files import Chunk, one_row, flat_map_files
from orebook.storage import open_file

BATCH_ROWS = 10_000

_FOOTER_SCHEMA = pa.schema(
    {"n_records": pa.int64(), "first_recs": pa.list_(pa.int64()), "reason": pa.string()}
)
_RECORDS_SCHEMA = pa.schema(
    {"rec": pa.int64(), "cells": pa.map_(pa.string(), pa.string())}
)


def import_existing_files(
    folder: str, store: RegisterStore, states: Sequence[str] = STATES
) -> None:
    """Import each `<folder>/<site_id>/<uf>.parquet` whose state is not yet in the store.

    A file's modification time is used as its load time, so the next refresh downloads only newer
    archives and publishes the rest from the imported records. Source files are never modified and
    are read with one task per row group. Columns are matched by name, regardless of case or type,
    and row order is preserved. Unreadable files are logged as rejects, leaving their states to be
    downloaded.
    """
    with scratch_scope(store.spark):
        inventory_df = file_inventory(list_stored_files(store.spark, folder), states)
        new_df = inventory_df.join(store.ledger(), list(ARCHIVE_KEY), "left_anti")
        files_df = materialize(
            flat_map_files(
                distribute_work(new_df), _read_footer, ["file_path"], _FOOTER_SCHEMA
            )
        )
        bad_df = files_df.filter("reason IS NOT NULL").select(
            *ARCHIVE_KEY, "file_path", "reason"
        )
        store.rejects.set_aside("stored_files", bad_df)
        entries_df = files_df.filter("reason IS NULL").selectExpr(
            "*", "loaded_at AS modified_at", "bigint(NULL) AS archive_id"
        )
        store.load_records(_read_raw_records(entries_df), entries_df)


def import_report(
    store: RegisterStore, status_df: DataFrame, processos_df: DataFrame
) -> DataFrame:
    """Report each state's status and record counts for the first refresh after an import.

    `n_published` counts the raw records whose process appears in the published `processos_df`.
    """
    key = list(ARCHIVE_KEY)
    process_key_cols = [key_to_string(name).alias(name) for name in PROCESS_KEY]
    published_counts_df = (
        read_stored_claim_fields(store.partitions)
        .groupBy(*key, *process_key_cols)
        .count()
        .join(processos_df, list(PROCESS_KEY), "left_semi")
        .groupBy(*key)
        .agg(F.sum("count").alias("n_published"))
    )
    stale_df = status_df.filter("status != 'current'").select(*key, "status")
    states_df = (
        store.ledger()
        .join(stale_df, key, "full")
        .join(published_counts_df, key, "left")
    )
    return states_df.selectExpr(
        *key,
        "coalesce(status, 'adopted') AS status",
        "modified_at AS stored_at",
        "coalesce(n_records, 0) AS n_records",
        "coalesce(n_published, 0) AS n_published",
    )


def _read_raw_records(files_df: DataFrame) -> DataFrame:
    lineage_cols = [*ARCHIVE_KEY, "archive_id"]
    reader_cols = ["file_path", "row_group", "first_rec"]
    row_groups_df = files_df.select(
        *lineage_cols, "file_path", posexplode("first_recs").alias(*reader_cols[1:])
    )
    records_df = flat_map_files(
        distribute_work(row_groups_df),
        _read_row_group,
        reader_cols,
        _RECORDS_SCHEMA,
        drops=reader_cols,
    )
    typed_cols = (
        _cast_text(col("cells")[name], dtype).alias(name)
        for name, dtype in SOURCE_FIELDS.items()
    )
    extra_fields = map_filter("cells", lambda name, _: ~name.isin(*SOURCE_FIELDS))
    extra_strings = transform_values(extra_fields, lambda _, text: as_other_field(text))
    return records_df.select(
        *lineage_cols, "rec", *typed_cols, extra_strings.alias(OTHER_FIELDS)
    )


def _cast_text(text: Column, data_type: str) -> Column:
    return parse_integer(text) if data_type == "bigint" else text.try_cast(data_type)


def _read_footer(path: str) -> list[Chunk]:
    with open_file(path) as file:
        try:
            footer = pq.read_metadata(file)
        except pa.ArrowInvalid:
            return one_row(reason="bad_parquet")
    if footer.num_rows and SOURCE_FIELDS.keys() - map(str.lower, footer.schema.names):
        return one_row(reason="missing_field")
    row_counts = [
        footer.row_group(index).num_rows for index in range(footer.num_row_groups)
    ]
    return one_row(
        n_records=footer.num_rows, first_recs=np.cumsum([0, *row_counts])[:-1]
    )


def _read_row_group(path: str, row_group: int, first_rec: int) -> Iterator[Chunk]:
    """Read each record as a map of lowercase column name to string, since types vary by file."""
    with open_file(path) as file:
        for batch in pq.ParquetFile(file).iter_batches(BATCH_ROWS, [row_group]):
            n_rows, n_columns = batch.shape
            row_idx, col_idx = np.divmod(np.arange(n_rows * n_columns), n_columns)
            keys = pa.array([name.lower() for name in batch.column_names]).take(col_idx)
            values = pa.concat_arrays(
                [column.cast(pa.string()) for column in batch.columns]
            )
            offsets = np.arange(n_rows + 1) * n_columns
            cells = pa.MapArray.from_arrays(
                offsets, keys, values.take(col_idx * n_rows + row_idx)
            )
            yield {"rec": first_rec + np.arange(n_rows), "cells": cells}
            first_rec += n_rows
