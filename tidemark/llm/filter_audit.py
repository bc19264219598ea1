"""What each filter of a cleaning chain removes, for every order in which the filters can run."""

from __future__ import annotations

from hashlib import blake2b
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shared import texts_of

#: Filters by letter; what fails the k-th one has bit k in its mask.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"


def failed_alone(text: str) -> int:
    """The mask of the filters that a text fails whatever other texts there are.

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 % of the characters are capitals A to Z.
    D: one of the symbols #$%&*| occurs. Words stand between ASCII white space.
    """
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * capitals > 10 * len(text),
        len(data.translate(None, SYMBOLS)) < len(data),
    )
    return sum(bad << k for k, bad in enumerate(failed))


@F.arrow_udf(T.StructType([T.StructField("mask", T.IntegerType()), T.StructField("digest", T.BinaryType())]))
def checked(texts: pa.Array) -> pa.Array:
    """The mask of `failed_alone` and a digest that only equal texts share; null counts as empty."""
    masks, digests = [], []
    for text in texts_of(texts):
        masks.append(failed_alone(text or ""))
        digests.append(blake2b((text or "").encode(), digest_size=16).digest())
    return pa.StructArray.from_arrays([pa.array(masks, pa.int32()), pa.array(digests, pa.binary())], ["mask", "digest"])


def failure_counts(documents: DataFrame, labels: DataFrame, part: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(part, mask, n, good, toxic): how many documents of each part fail exactly the filters in the mask.

    Filter E removes a document whose text a smaller id has too, in any part; a null id counts as the largest. `labels` has the columns
    quality and toxic; `good` and `toxic` count the documents for which they are 1. Equal texts are counted together
    before they meet, so a text that fills a third of the table is a few rows.
    """
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"), checked(text_column).alias("text")).join(marks, "id", "left")
    kind = ["part", "mask", "good", "toxic"]
    rows = rows.select("id", "part", "text.*", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    rows = rows.groupBy("id", "digest", *kind).agg(F.count("*").alias("n"))  # ids may repeat
    alike = rows.groupBy("digest", *kind).agg(F.sum("n").alias("n"), F.min(F.struct(F.col("id").isNull().alias("last"), "id", "n")).alias("first"))
    place = F.struct("first.last", "first.id")
    stay = F.when(place.eqNullSafe(F.min(place).over(Window.partitionBy("digest"))), F.col("first.n")).otherwise(0)
    alike = alike.withColumn("stay", stay)
    both = F.array(F.struct("mask", F.col("stay").alias("n")), F.struct(F.col("mask").bitwiseOR(REPEATED).alias("mask"), (F.col("n") - F.col("stay")).alias("n")))
    counted = alike.select("part", "good", "toxic", F.inline(both))
    return counted.groupBy("part", "mask").agg(F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")))


def removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """At which step each mask is removed in each order; the number of filters if never.

    The min-plus product of the masks (masks x filters; a filter that is not failed costs more steps than there are) and
    the filters' positions (orders x filters).
    """
    never = failed.shape[1]
    costs = np.where(failed, 0, never)
    return np.minimum((costs[:, None, :] + positions[None, :, :]).min(axis=2), never)


def removals(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each part, order of the filters and step: what the step removes, and what it would have removed alone.

    Takes the rows of `failure_counts`, at most one for each part and mask. Returns the columns part, filter_order, step (from 1), kept, removed,
    redundant (failing this filter, but removed before), unique_fails (failing this filter only), good_lost, toxic_lost
    and shapley (removed by this filter, summed over all orders). No documents give no rows.
    """
    orders = np.array(list(permutations(range(len(filters)))))
    positions = np.argsort(orders, axis=1)  # the inverse permutations
    names = ["".join(filters[k] for k in order) for order in orders]

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        masks, weights = group["mask"].to_numpy(), group[["n", "good", "toxic"]].to_numpy(np.int64)
        failed = (masks[:, None] >> np.arange(len(filters)) & 1).astype(bool)
        lost = np.zeros((len(orders), len(filters) + 1, 3), np.int64)
        np.add.at(lost, (np.arange(len(orders))[None, :], removal_steps(failed, positions)), weights[:, None, :])
        removed = lost[:, :-1, 0]
        by_filter = np.take_along_axis(removed, positions, axis=1).sum(axis=0)
        alone = np.array([weights[masks == 1 << k, 0].sum() for k in range(len(filters))])
        columns = {
            "kept": weights[:, 0].sum() - removed.cumsum(axis=1),
            "removed": removed,
            "redundant": (weights[:, 0] @ failed)[orders] - removed,
            "unique_fails": alone[orders],
            "good_lost": lost[:, :-1, 1],
            "toxic_lost": lost[:, :-1, 2],
            "shapley": by_filter[orders],
        }
        steps = {"part": group["part"].iloc[0], "filter_order": np.repeat(names, len(filters)), "step": np.tile(np.arange(1, len(filters) + 1), len(orders))}
        return pd.DataFrame(steps | {name: values.ravel() for name, values in columns.items()})

    numbers = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    return counts.groupBy("part").applyInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in numbers))
