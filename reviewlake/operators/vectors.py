"""MLlib vectors put together by Spark, whatever the size of the vocabulary."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.session import output_folder


def with_vectors(
    docs: DataFrame, entries: DataFrame, size: int, unit_length: bool = False, keys: tuple[str, ...] = ("review_id",)
) -> DataFrame:
    """Add ``features``, a sparse vector of each document's ``entries(*keys, index, value)``.

    Documents without entries get an empty vector. In Parquet an MLlib vector
    is the struct that is built here, so the rows are stored and read again
    with the vector type; no Python code and no list of terms is needed.
    """
    cell = F.struct(F.col("index").cast("int").alias("index"), F.col("value").cast("double").alias("value"))
    cells = F.sort_array(F.collect_list(cell))
    found = docs.join(entries.groupBy(*keys).agg(cells.alias("_cells")), list(keys), "left")
    none = F.array().cast("array<struct<index: int, value: double>>")
    found = found.withColumn("_cells", F.coalesce("_cells", none))
    values = F.col("_cells.value")
    if unit_length:
        length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, v: total + v * v))
        # As the only element of an array the length is computed once, not again for every value.
        values = F.transform(F.array(length), lambda whole: F.transform(F.col("_cells.value"), lambda v: v / whole))[0]
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"),
        F.col("_cells.index").alias("indices"), values.alias("values"),
    )
    folder = output_folder(docs.sparkSession, "vectors")
    found.select(*docs.columns, vector.alias("features")).write.parquet(folder)
    schema = T.StructType([*docs.schema.fields, T.StructField("features", VectorUDT())])
    return docs.sparkSession.read.schema(schema).parquet(folder)


def heaviest_terms(weights: np.ndarray, vocabulary: DataFrame, n: int) -> DataFrame:
    """``(row, rank, term, weight)``: the ``n`` largest weights in each row of a model's matrix.

    Ties go to the smaller index, which is the smaller term. Only the chosen
    indexes meet the vocabulary.
    """
    places = np.arange(weights.shape[1])
    rows = [
        (r, rank, int(i), float(weights[r, i]))
        for r in range(weights.shape[0])
        for rank, i in enumerate(np.lexsort((places, -weights[r]))[:n], 1)
    ]
    chosen = vocabulary.sparkSession.createDataFrame(rows, "row int, rank int, index int, weight double")
    return vocabulary.select("term", "index").join(F.broadcast(chosen), "index").select("row", "rank", "term", "weight")
