"""Split series into fixed-size pages for sequential algorithms, where each step depends on the previous one.

Such an algorithm must scan a series in a single task. Pages are therefore summarised in parallel, and the task
reads one summary per page, loading a page from shared storage only when its summary is insufficient. The
number of Spark jobs does not depend on the data.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom import files
from fleetloom.functions.times import floor_div
from fleetloom.operators.keyed import join_null_safe
from fleetloom.operators.series import BLOCK_COLUMN, BlockedSeries
from fleetloom.session import TASK_ROWS
from fleetloom.sources.log_paths import open_file
from fleetloom.workspace import materialize, new_scratch_path

PAGE_ROWS = 65_536
_PAGES_PER_FILE = 8
_MAX_CACHED_FILES = 4


class PagedValues(NamedTuple):
    """The page summaries of one series and a function that loads a page's values on demand."""

    summaries: list[np.ndarray]
    page: Callable[[int], np.ndarray]


class Pages:
    """Paged series. `rows` has the keys, a 0-based `page_no` and `readings`, an ordered array of up to `size` rows."""

    def __init__(self, series: BlockedSeries, value_col: str):
        self.keys = list(series.keys)
        self.values = F.col("readings")[value_col]
        self.size = min(PAGE_ROWS, TASK_ROWS.get(series.rows.sparkSession))
        reading = F.struct(
            "_place", *series.rows.drop(BLOCK_COLUMN, *self.keys).columns
        )
        page_no = floor_div(F.col("_place") - 1, self.size).alias("page_no")
        page_groups = series.numbered("_place").rows.groupBy(*self.keys, page_no)
        self.rows = materialize(
            page_groups.agg(F.sort_array(F.collect_list(reading)).alias("readings")),
            "pages",
        )
        self._long = self.rows.where("page_no = 1").select(*self.keys)

    def of_short_series(self) -> DataFrame:
        """Return the pages of series that fit in a single page."""
        return join_null_safe(
            self.rows.where("page_no = 0"), self._long, self.keys, "anti"
        )

    def walk_long_series(
        self,
        summarise: Callable[[np.ndarray], np.ndarray],
        scan: Callable[[PagedValues], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Apply `scan` to each multi-page series and return the batches it yields, with the series keys added."""
        spark, keys = self.rows.sparkSession, self.keys
        schema = ", ".join(filter(None, [self._long.schema.toDDL(), schema]))
        if self._long.isEmpty():
            return spark.createDataFrame([], schema).limit(0)

        def summarise_batch(pages: pa.Array) -> pa.Array:
            return pa.array(
                [summarise(page.values.to_numpy()) for page in pages],
                pa.list_(pa.float64()),
            )

        def scan_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            manifest = pa.Table.from_batches(batches).sort_by("page_no")
            for batch in map(pa.record_batch, scan(_paged_values(manifest))):
                key_arrays = {
                    name: pa.repeat(manifest[name][0], len(batch)) for name in keys
                }
                yield pa.record_batch(
                    key_arrays | dict(zip(batch.schema.names, batch.columns))
                )

        scratch_path = new_scratch_path(spark, "page-values")
        values_df = join_null_safe(self.rows, self._long, keys, "semi").select(
            *keys, "page_no", self.values.alias("page")
        )
        values_df.write.option("maxRecordsPerFile", _PAGES_PER_FILE).parquet(
            scratch_path
        )
        files.remove_at_exit(spark, scratch_path)
        summary = F.arrow_udf(summarise_batch, "array<double>")("page").alias("summary")
        location_cols = ("_metadata.file_path", "_metadata.row_index")
        manifest_df = spark.read.parquet(scratch_path).select(
            *keys, "page_no", summary, *location_cols
        )
        return materialize(
            manifest_df.groupBy(*keys).applyInArrow(scan_series, schema), "page-walk"
        )


def _paged_values(manifest: pa.Table) -> PagedValues:
    @lru_cache(_MAX_CACHED_FILES)
    def read_page_file(uri: str) -> pa.ChunkedArray:
        with open_file(unquote(uri)) as stream:
            return pq.ParquetFile(stream).read(["page"], use_threads=False)["page"]

    def load_page(page_no: int) -> np.ndarray:
        return read_page_file(manifest["file_path"][page_no].as_py())[
            manifest["row_index"][page_no].as_py()
        ].values.to_numpy()

    return PagedValues(list(manifest["summary"].to_numpy()), load_page)
