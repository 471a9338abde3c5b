"""Write web pages as WARC archives that are byte-identical across runs and clusters.

Records are sorted by URL and range-partitioned into *shards* whose boundaries depend only on the data.
Each task streams its shard into files of bounded compressed size, one gzip member per record. A file
is written under a temporary name and renamed on completion to a name containing its digest, so task
retries are idempotent. The archive is committed when its *manifest*, the list of these files, is
renamed into place; readers only read files listed in the manifest.
"""

import hashlib
import io
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.draws import uniform
from holdfast.llm.rows import with_row_numbers
from holdfast.llm.storage import open_folder
from holdfast.llm.warc_format import Page, Payload, decode, encode
from holdfast.operators.joins import join_lookup
from holdfast.runtime import materialize, task_count
from holdfast.sources.tables import exists, rename

MANIFEST = "manifest"
MANIFEST_SCHEMA = "shard int, file_no int, file_name string, n_records long, n_bytes long, sha256 string"
RECORD_SCHEMA = """file_name string, page_id long, uri string, record_type string, record_id string, refers_to long,
    refers_to_record string, payload_bytes long, payload_digest string, payload binary"""

_HEADER_BYTES = 500
_BOUNDARY_KEY_BYTES = 128
_SAMPLES_PER_SHARD = 64
_GZIP_WINDOW_BITS = 31
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, compression and record settings for an archive.

    Each shard holds about ``shard_bytes`` of records, with the shard count clamped between ``min_shards``
    and ``max_shards``; the latter limits the boundary list broadcast to the executors. The writer rolls over
    to a new file when the next record would exceed ``file_bytes`` compressed bytes. Identical payloads of
    at least ``min_revisit_bytes`` are deduplicated. All records use ``date``, because wall-clock timestamps
    would make the output non-deterministic.
    """

    shard_bytes: int = 2**30
    min_shards: int = 32
    max_shards: int = 100_000
    file_bytes: int = 2**27
    compression_level: int = 6
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among pages with the same payload, the one with the greatest (``page_id``, ``url``) becomes the response
    record. All others, including exact duplicates of that row, become revisit records. Nulls sort first.
    A null ``html`` is an empty payload, a null ``url`` is written as ``about:invalid``, and other columns
    are ignored. Empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already
    contains an archive; a folder left by an interrupted run can be reused.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    records = _build_records(pages)
    index = materialize(records.drop("content"))
    originals = index.where(F.col("size") >= layout.min_revisit_bytes).groupBy(
        "sha1", "size"
    )
    originals = (
        originals.agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    originals = materialize(originals)

    is_stored = F.col("original").isNull() | (F.col("page") == F.col("original"))
    index = join_lookup(index, originals, ["sha1", "size"], "left")
    record_bytes = F.when(is_stored, F.col("size")).otherwise(0) + _HEADER_BYTES
    boundaries = _compute_shard_boundaries(
        index.select("key", record_bytes.alias("bytes")), layout
    )
    records = join_lookup(records, originals, ["sha1", "size"], "left")
    records = records.withColumns(
        {
            "content": F.when(is_stored, F.col("content")),
            "shard": _shard(spark, boundaries),
        }
    )
    sorted_df = records.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("shard", "key", "page", "sha1")

    staging_dir = f"_{MANIFEST}-{uuid.uuid4().hex}"
    write = partial(
        _write_shards,
        folder,
        layout,
        to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA)),
    )
    sorted_df.drop("key").mapInArrow(write, MANIFEST_SCHEMA).hint(
        "rebalance"
    ).write.json(f"{folder}/{staging_dir}")
    rename(spark, f"{folder}/{staging_dir}", f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the list of files in an archive. ``shard`` and ``file_no`` define the file order."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records in the manifest's files and verify their digests. Revisit records have a null ``payload``."""
    manifest = read_manifest(spark, folder)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    repartitioned = manifest.repartition(task_count(spark, manifest.count()))
    return repartitioned.mapInArrow(
        partial(_read_files, folder, to_arrow_schema(schema)), schema
    )


def _build_records(pages: DataFrame) -> DataFrame:
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
    )
    records = pages.select(
        page.alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("content"),
    )
    records = records.withColumns(
        {"sha1": F.unhex(F.sha1("content")), "size": F.length("content").cast("long")}
    )
    # The hash suffix lets pages with the same URL span shards. NULs in the URL are escaped to sort after the suffix.
    escaped_url = F.replace(
        F.coalesce("page.url", F.lit("")), F.lit("\0"), F.lit("\0\x7f")
    )
    return records.withColumn(
        "key",
        F.concat_ws("\0", escaped_url, F.hex(F.xxhash64("page", "sha1"))).cast(
            "binary"
        ),
    )


def _compute_shard_boundaries(index: DataFrame, layout: ArchiveLayout) -> list[bytes]:
    """Return deterministic boundary keys that balance shard sizes. Spark's range partitioner resamples on every run."""
    total_bytes = index.agg(F.sum("bytes")).first()[0] or 1
    n_shards = min(
        max(math.ceil(total_bytes / layout.shard_bytes), layout.min_shards),
        layout.max_shards,
    )
    sample = index.where(
        uniform(F.col("key"), 0, "cut")
        < F.col("bytes") * (n_shards * _SAMPLES_PER_SHARD / total_bytes)
    )
    ranked = with_row_numbers(sample.select("key").distinct(), ["key"], "place")
    step = max(math.ceil(ranked.count() / n_shards), 1)
    boundaries = ranked.where((F.col("place") % step == 0) & (F.col("place") > 0))
    # Truncate each boundary to _BOUNDARY_KEY_BYTES, or the longer prefix that distinguishes it from the previous sample.
    boundaries = boundaries.join(
        ranked.select(
            (F.col("place") + 1).alias("place"), F.col("key").alias("before")
        ),
        "place",
    )
    positions = F.sequence(F.lit(1), F.length("key"))
    differs = F.transform(
        positions,
        lambda pos: F.substring("key", pos, 1) != F.substring("before", pos, 1),
    )
    prefix_len = F.greatest(
        F.array_position(differs, True).cast("int"), F.lit(_BOUNDARY_KEY_BYTES)
    )
    return sorted(
        bytes(boundary)
        for (boundary,) in boundaries.select(
            F.substring("key", 1, prefix_len)
        ).collect()
    )


def _shard(spark: SparkSession, cuts: list[bytes]) -> Column:
    boundaries_bc = spark.sparkContext.broadcast(np.array(cuts, object))

    def find_shard_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries_bc.value, keys.to_numpy(zero_copy_only=False), side="right"
            ),
            pa.int32(),
        )

    return F.arrow_udf(find_shard_ids, "int")("key")


def _write_shards(
    folder: str,
    layout: ArchiveLayout,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for table in map(pa.table, batches)
        for chunk in table.to_batches(256)
        for row in chunk.to_pylist()
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        for file_no, members in groupby(
            _assign_file_numbers(
                _iter_gzip_members(shard_rows, layout), layout.file_bytes
            ),
            itemgetter(0),
        ):
            entry = _write_file(
                folder, f"pages-{shard:06d}-{file_no:04d}", map(itemgetter(1), members)
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "file_no": file_no, **entry}], schema
            )


def _iter_gzip_members(rows: Iterable[dict], layout: ArchiveLayout) -> Iterator[bytes]:
    for _, duplicates in groupby(rows, itemgetter("page", "sha1")):
        for duplicate_index, row in enumerate(duplicates):
            is_revisit = row["original"] and (
                duplicate_index or row["original"] != row["page"]
            )
            original = Page(**row["original"]) if is_revisit else None
            payload = Payload(row["sha1"], row["size"], row["content"])
            record = encode(
                Page(**row["page"]), duplicate_index, payload, layout.date, original
            )
            yield zlib.compress(record, layout.compression_level, _GZIP_WINDOW_BITS)


def _assign_file_numbers(
    members: Iterable[bytes], file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    file_no = current_bytes = 0
    for member in members:
        if current_bytes and current_bytes + len(member) > file_bytes:
            file_no, current_bytes = file_no + 1, 0
        current_bytes += len(member)
        yield file_no, member


def _write_file(folder: str, stem: str, members: Iterable[bytes]) -> dict:
    fs = open_folder(folder, create=True)
    temp_name = f"_{stem}-{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    n_records = 0
    n_bytes = 0
    with fs.open_output_stream(temp_name, buffer_size=2**20) as stream:
        for member in members:
            digest.update(member)
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
    name = f"{stem}-{digest.hexdigest()[:12]}.warc.gz"
    fs.move(temp_name, name)
    return {
        "file_name": name,
        "n_records": n_records,
        "n_bytes": n_bytes,
        "sha256": digest.hexdigest(),
    }


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        name = entry["file_name"]
        remaining = entry["n_records"]
        buffer = []
        buffer_bytes = 0
        with open_folder(folder).open_input_stream(name, compression="gzip") as stream:
            for record in decode(io.BufferedReader(stream, 2**20)):
                buffer.append({"file_name": name, **record})
                remaining, buffer_bytes = (
                    remaining - 1,
                    buffer_bytes + len(record["payload"] or b"") + _HEADER_BYTES,
                )
                if buffer_bytes >= _BATCH_BYTES or not remaining:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
        if remaining:
            raise ValueError(
                f"{name} does not hold the {entry['n_records']} records of the manifest"
            )
