"""A folder of JSON documents, one ``<doc_key>.json`` file each, written with one entry per line.

A small document is sorted and written by a single task, and read as one row. A large document is
range-partitioned, sorted and serialized in parallel, so the final task only concatenates the chunks.
It is read in byte ranges aligned to entry boundaries.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from erario.functions.json_records import parse_mapping, parse_records, record_to_json
from erario.operators.frames import extend, project, summarize, union
from erario.operators.skew import MAX_HOT_GROUPS
from erario.sources import document_files
from erario.sources.document_files import ARRAY, OBJECT, SUFFIX
from erario.sources.folders import FileSystem, OutputFolder, settled
from erario.sources.scratch import materialize, scratch_space
from erario.sources.text_files import FILE_NAME_EXPR

# Documents above this threshold are considered large and are read in byte ranges of this size.
LARGE_DOCUMENT_BYTES = 8 * 2**20

_BYTES_PER_TASK = 64 * 2**20
_PARSERS = {ARRAY: parse_records, OBJECT: parse_mapping}


class DocumentSelection(NamedTuple):
    """Documents as returned by ``DocumentFolder.read``, and the keys of those too large for a single task."""

    bodies: DataFrame
    large: list[str]


class DocumentFolder:
    """Reads and writes documents by key."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read ``doc_key`` and ``body`` for the documents in ``keys``, or by default for all except ``empty_files``.

        A missing document has a null body. A large document is split into multiple rows, each holding a
        JSON array, with ``n_earlier`` giving the number of preceding records.
        """
        if keys is not None:
            return self.select(keys).bodies
        with settled(self.spark, self.path):
            raw_df = self.spark.read.load(
                self.path, "binaryFile", pathGlobFilter=f"*{SUFFIX}"
            )
        stem_expr = f"left({FILE_NAME_EXPR}, length({FILE_NAME_EXPR}) - {len(SUFFIX)})"
        files_df = project(
            raw_df,
            doc_key=f"try_url_decode({stem_expr})",
            size="length",
            body="string(content)",
        )
        large_sizes, _ = _collect_size_stats(files_df)
        # Files excluded by this filter are never opened.
        return self._with_ranges(
            files_df.where(~_doc_key_in(large_sizes)), large_sizes, ARRAY
        )

    def select(self, keys: DataFrame, brackets: str = ARRAY) -> DocumentSelection:
        """Read the documents in ``keys``. Tasks access the files directly, without listing the folder."""
        keys_df = keys.select("doc_key")
        with settled(self.spark, self.path):
            large_sizes, total_small_bytes = _collect_size_stats(
                self._with_size(keys_df.distinct())
            )
        # Keys are much smaller than their documents, so Spark would otherwise put far too many in each partition.
        n_partitions = max(self._cores, total_small_bytes // _BYTES_PER_TASK)
        small_keys_df = (
            keys_df.where(~_doc_key_in(large_sizes))
            .repartition(n_partitions, "doc_key")
            .distinct()
        )
        small_docs_df = self._with_body(
            extend(small_keys_df, start="bigint(NULL)", end="bigint(NULL)"), brackets
        )
        return DocumentSelection(
            self._with_ranges(small_docs_df, large_sizes, brackets), list(large_sizes)
        )

    def empty_files(self, keys: DataFrame | None = None) -> DataFrame:
        """Return ``doc_key`` and an empty ``body`` for zero-byte files, which Spark's reader skips.

        If ``keys`` is given, those files are checked in parallel. Otherwise a single task lists the entire folder.
        """
        if keys is not None:
            keys_df = (
                keys.select("doc_key").repartition(self._cores, "doc_key").distinct()
            )
            return project(
                self._with_size(keys_df).where("size = 0"), "doc_key", body="''"
            )
        list_empty = partial(document_files.empty_documents, self.path)
        return extend(
            self.spark.range(1, numPartitions=1).mapInArrow(
                list_empty, "doc_key STRING"
            ),
            body="''",
        )

    def write_bodies(self, documents_df: DataFrame) -> None:
        """Write each ``body`` verbatim. A null body produces an empty file."""
        entries_df = project(documents_df, "doc_key", entry="body")
        self._run(entries_df, partial(document_files.write_documents, self.path, ""))

    def write_records(
        self,
        records: DataFrame,
        order: Sequence[str],
        *,
        keys: DataFrame | None = None,
        keep: str = "true",
        large: Sequence[str] = (),
    ) -> None:
        """Write each document's records as a JSON array sorted by ``order``.

        ``keys`` lists documents to write even if they have no records. ``keep`` is a SQL predicate on
        records; it may use window functions partitioned by document without an extra shuffle.
        ``large`` lists the documents to sort in parallel. A record's ``stored_json``, if set, is written verbatim.
        """
        rows_df = extend(records, is_record="true")
        if keys is not None:
            rows_df = union(rows_df, keys.select("doc_key"))
        json_expr = (
            f"coalesce(stored_json, {record_to_json()})"
            if "stored_json" in records.columns
            else record_to_json()
        )
        self._write(
            rows_df,
            f"if(is_record AND ({keep}), {json_expr}, NULL)",
            order,
            ARRAY,
            large,
        )

    def replace_all(self, write: Callable[["DocumentFolder"], None]) -> None:
        """Atomically replace this folder's contents with the documents ``write`` creates in an empty staging folder."""
        OutputFolder(self.spark, self.path).replace(
            lambda staging_dir: write(DocumentFolder(self.spark, staging_dir))
        )

    def write_mapping(self, doc_key: str, pairs_df: DataFrame) -> None:
        """Write a DataFrame of two string columns (key, then value) as a single JSON object."""
        key_col, value_col = pairs_df.columns
        # Add a placeholder row so the file is created even if there are no pairs.
        rows_df = union(
            pairs_df, self.spark.range(1, numPartitions=1).drop("id")
        ).withColumn("doc_key", F.lit(doc_key))
        entry_expr = f"CASE WHEN {key_col} IS NOT NULL THEN btrim(to_json(map({key_col}, {value_col})), '{OBJECT}') END"
        self._write_in_pieces(extend(rows_df, entry=entry_expr), [key_col], OBJECT)

    def read_mapping(self, doc_key: str, name: str, value: str) -> DataFrame:
        """Read a JSON object of strings into the two named columns. Fails if the file is missing or malformed."""
        bodies_df = self.select(
            self.spark.range(1, numPartitions=1).withColumn("doc_key", F.lit(doc_key)),
            OBJECT,
        ).bodies
        map_expr = f"coalesce({parse_mapping('body')}, raise_error(concat(doc_key, ' is absent or no JSON object')))"
        return bodies_df.selectExpr(f"explode({map_expr}) AS ({name}, {value})")

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _with_size(self, keys: DataFrame) -> DataFrame:
        return keys.mapInArrow(
            partial(document_files.measure_documents, self.path),
            "doc_key STRING, size BIGINT",
        )

    def _with_body(self, ranges_df: DataFrame, brackets: str) -> DataFrame:
        schema = StructType([*ranges_df.schema, StructField("body", StringType())])
        return ranges_df.mapInArrow(
            partial(document_files.read_documents, self.path, brackets), schema
        )

    def _with_ranges(
        self, whole: DataFrame, large: dict[str, int], brackets: str
    ) -> DataFrame:
        """Union the unsplit documents in ``whole`` with one row per byte range of each ``large`` document."""
        bodies_df = project(whole, "doc_key", "body", n_earlier="0")
        if not large:
            return bodies_df
        n_partitions = max(self._cores, sum(large.values()) // _BYTES_PER_TASK)
        ranges_df = self._plan_ranges(large, brackets, n_partitions).repartition(
            n_partitions
        )
        return union(
            bodies_df, self._with_body(ranges_df, brackets).select(*bodies_df.columns)
        )

    def _plan_ranges(
        self, sizes: dict[str, int], brackets: str, n_partitions: int
    ) -> DataFrame:
        """Return the byte ranges to read, each with the number of preceding entries.

        A validation pass parses every range. A failure means the document is malformed or was split inside
        an entry. Only a full read can tell which, so the plan falls back to reading that document unsplit.
        """
        files_df = self.spark.createDataFrame(
            pa.table({"doc_key": list(sizes), "size": list(sizes.values())})
        )
        offsets_df = project(
            files_df,
            "doc_key",
            start=f"explode(sequence(0, size - 1, {LARGE_DOCUMENT_BYTES}))",
        )
        ranges_df = extend(
            offsets_df, end=f"start + {LARGE_DOCUMENT_BYTES}"
        ).repartition(n_partitions)
        non_empty_df = self._with_body(ranges_df, brackets).where("NOT body <=> ''")
        counts_df = project(
            non_empty_df,
            *ranges_df.columns,
            n=f"coalesce(size({_PARSERS[brackets]('body')}), 0)",
        )
        validated_df = extend(
            materialize(counts_df, "ranges"),
            is_cut="every(n > 0) OVER (PARTITION BY doc_key)",
            n_earlier="int(sum(n) OVER (PARTITION BY doc_key ORDER BY start) - n)",
        )
        return project(
            validated_df.where("is_cut OR start = 0"),
            "doc_key",
            start="if(is_cut, start, NULL)",
            end="if(is_cut, `end`, NULL)",
            n_earlier="n_earlier",
        )

    def _write(
        self,
        rows: DataFrame,
        entry: str,
        order: Sequence[str],
        brackets: str,
        large: Sequence[str],
    ) -> None:
        """Evaluate the SQL expression ``entry`` for each row and write the non-null results."""
        partitioned_df = extend(
            rows.where(~_doc_key_in(large)).repartition("doc_key"), entry=entry
        )
        entries_df = partitioned_df.sortWithinPartitions("doc_key", *order).select(
            "doc_key", "entry"
        )
        self._run(
            entries_df, partial(document_files.write_documents, self.path, brackets)
        )
        # Write large documents last: the input may read from this folder and must not see a newly large document.
        if large:
            self._write_in_pieces(
                extend(rows.where(_doc_key_in(large)), entry=entry), order, brackets
            )

    def _write_in_pieces(
        self, entries: DataFrame, order: Sequence[str], brackets: str
    ) -> None:
        with scratch_space(self.spark, "pieces") as scratch_dir:
            entries.orderBy("doc_key", *order).select("doc_key", "entry").write.parquet(
                scratch_dir
            )
            staged_df = self.spark.read.schema("doc_key STRING").parquet(scratch_dir)
            chunks_df = project(
                staged_df, "doc_key", piece="_metadata.file_name"
            ).distinct()
            # Spark numbers the output files of a sorted DataFrame in order: part-<task>-<job>-c<file counter>.
            sort_keys = [
                F.regexp_extract("piece", r"part-(\d+)-.*-c(\d+)\.", group).cast("int")
                for group in (1, 2)
            ]
            sorted_chunks_df = chunks_df.repartition("doc_key").sortWithinPartitions(
                "doc_key", *sort_keys
            )
            self._run(
                sorted_chunks_df,
                partial(document_files.join_pieces, scratch_dir, self.path, brackets),
            )

    def _run(
        self,
        rows: DataFrame,
        writer: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    ) -> None:
        self._files.make_folder(self.path)
        rows.mapInArrow(writer, "n_documents BIGINT").write.format("noop").mode(
            "append"
        ).save()


def _collect_size_stats(files_df: DataFrame) -> tuple[dict[str, int], int]:
    """Return the ``size`` of each large document by ``doc_key``, and the total bytes of all small documents."""
    bucketed_df = project(
        files_df, "size", doc_key=f"if(size > {LARGE_DOCUMENT_BYTES}, doc_key, NULL)"
    )
    largest_df = (
        summarize(bucketed_df, ["doc_key"], size="sum(size)")
        .orderBy(F.desc("size"))
        .limit(MAX_HOT_GROUPS)
    )
    sizes = dict(largest_df.collect())
    return sizes, sizes.pop(None, None) or 0


def _doc_key_in(keys: Iterable[str]) -> Column:
    return F.col("doc_key").isin(list(keys)).eqNullSafe(True)
