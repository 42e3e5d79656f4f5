"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are refined by Lloyd's rounds that only look at active entries. A
part whose assigned entry did not move in the last round keeps its stored exact
distance, and only entries that moved are compared with it; all other parts
are compared with every entry. All arithmetic is on integers, so the result is
that of comparing everything, ties by the lower index included.
"""

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DecimalType, LongType, StructField, StructType

from cobuy.llm.batches import pieces
from cobuy.sources.workspace import new_run_dir

SCALE = 256
# Squared distances of scaled components up to NEAR fit 64 bits; beyond, Python's integers take over.
NEAR = 1 << 26
# Scaled components beyond this count as this, so that sums and squares fit 38 digits.
FAR = 10**17


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances (rows x entries)."""
    return ((parts[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, assigned: np.ndarray,
             far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, from the last round's.

    ``moved`` tells which entries differ from the last round. Parts with a
    fixed entry look at moved ones alone; an equally near entry wins if its
    index is lower.
    """
    assigned, far = assigned.copy(), far.copy()
    rescan = np.flatnonzero(moved[assigned])
    if len(rescan):
        distances = _squares(parts[rescan], entries)
        new = distances.argmin(axis=1)
        fixed = np.flatnonzero(~moved[assigned])
        assigned[rescan], far[rescan] = new, distances[np.arange(len(rescan)), new]
    else:
        fixed = np.arange(len(parts))
    active = np.flatnonzero(moved)
    if len(active) and len(fixed):
        distances = _squares(parts[fixed], entries[active])
        best = distances.argmin(axis=1)
        near, index = distances[np.arange(len(fixed)), best], active[best]
        closer = (near < far[fixed]) | ((near == far[fixed]) & (index < assigned[fixed]))
        assigned[fixed[closer]], far[fixed[closer]] = index[closer], near[closer]
    return assigned, far


def _matrix(column: pa.Array, exact: bool) -> np.ndarray:
    """List column to a matrix of 64-bit numbers, or of Python's integers if ``exact``."""
    if exact:
        return np.array([[int(x) for x in row] for row in column.to_pylist()], object)
    return column.flatten().to_numpy().reshape(len(column), -1)


def _assign(books: np.ndarray, moved: np.ndarray, exact: bool):
    """Nearest entries for stored rows (id, label, parts), or for rows that also hold the last round's answers."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, _, width = books.shape
        for batch in pieces(batches):
            if not batch.num_rows:
                continue
            parts = _matrix(batch["parts"], exact).reshape(-1, count, width)
            assigned, far = np.zeros((len(parts), count), np.int64), np.zeros((len(parts), count), parts.dtype)
            if "assigned" in batch.schema.names:
                assigned = np.frombuffer(b"".join(batch["assigned"].to_pylist()), np.uint8).reshape(-1, count).astype(np.int64)
                far = _matrix(batch["far"], exact).copy()
            for k in range(count):
                assigned[:, k], far[:, k] = reassign(parts[:, k], books[k], moved[k], assigned[:, k], far[:, k])
            number = pa.decimal128(38, 0) if exact else pa.int64()
            ends = pa.array(np.arange(len(parts) + 1) * count, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["parts"], pa.array([a.tobytes() for a in assigned.astype(np.uint8)], pa.binary()),
                 pa.ListArray.from_arrays(ends, pa.array(far.reshape(-1), number))], names=["id", "label", "parts", "assigned", "far"])

    return assign


def _sums(books: np.ndarray, exact: bool):
    """Per part, entry and component: how many parts of this task the entry has, and their sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in pieces(batches):
            if not batch.num_rows:
                continue
            parts = _matrix(batch["parts"], exact).reshape(-1, len(books), books.shape[2])
            assigned = np.frombuffer(b"".join(batch["assigned"].to_pylist()), np.uint8).reshape(-1, len(books))
            for k in range(len(books)):
                np.add.at(sums[k], assigned[:, k], parts[:, k])
                np.add.at(sizes[k], assigned[:, k], 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size)), pa.array(np.repeat(sizes.reshape(-1), books.shape[2])),
             pa.array([int(x) for x in sums.reshape(-1)], pa.decimal128(38, 0))], names=["place", "n", "total"])

    return add


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x components) that they refer to.

    Components are scaled to ``floor(256 * x)``. Codebooks start from the
    vectors with the smallest ids and are refined ``rounds`` times; an entry
    becomes the rounded-down mean of its parts, and unused entries stay.
    Returns (id, label, code, error): a byte per part, and the summed squared
    distances between the scaled vector and what its code stands for.

    Vectors that are null or hold nulls, NaN or infinity are left out.
    Vectors shorter than the longest, or than a multiple of ``parts``, count
    as filled up with zeros. Scaled components beyond 10**17 count as that,
    and errors beyond a long as the largest long. Rows that repeat an id are separate vectors.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector_codes")
    usable = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    kept = kept.where(F.col("vector").isNotNull() & F.coalesce(usable, F.lit(False)))
    longest, largest = kept.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width = max(1, -(-(longest or 0) // parts)) * parts
    exact = (largest or 0) * SCALE >= NEAR
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(FAR))), F.lit(-float(FAR)))))
    kept.select("id", "label", F.concat(whole, F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))).alias("parts")
                ).write.parquet(f"{folder}/parts")

    state = spark.read.parquet(f"{folder}/parts")
    first = [r["parts"] for r in state.orderBy("id", "parts").limit(entries).collect()]
    books = np.array(first, object if exact else np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    number = DecimalType(38, 0) if exact else LongType()
    schema = StructType([*state.schema.fields, StructField("assigned", BinaryType()), StructField("far", ArrayType(number))])
    for step in range(rounds + 1):
        state.mapInArrow(_assign(books, moved, exact), schema).write.parquet(f"{folder}/round-{step}")
        state = spark.read.parquet(f"{folder}/round-{step}")
        if step < rounds:
            new = books.copy()
            sums = state.mapInArrow(_sums(books, exact), "place long, n long, total decimal(38,0)").where("n > 0")
            for place, n, total in sums.groupBy("place").agg(F.sum("n"), F.sum("total")).collect():
                new.reshape(-1)[place] = int(total) // n
            moved = (new != books).any(axis=2)
            books = new
    error = F.aggregate(F.transform("far", lambda x: x.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"),
                        lambda a, x: (a + x).cast("decimal(38,0)"))
    codes = state.select(F.col("id").alias(id_col), F.col("label").alias(label_col), F.col("assigned").alias("code"),
                         F.least(error, F.lit(2**63 - 1).cast("decimal(38,0)")).cast("long").alias("error"))
    return codes, books
