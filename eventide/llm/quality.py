"""Text quality: the probability that a reader would keep a document, from its bytes alone."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.byte_cnn import ByteCnn, fit
from eventide.llm.tables import labelled_sample

KEEP_FROM = 0.3


def train(docs: DataFrame, labels: DataFrame, size: int = 1500) -> ByteCnn:
    """Fit the network on at most ``size`` documents labelled in ``labels.quality`` (0 or 1), on
    their whole texts. Without labelled documents the network is untrained and scores everything near
    one half."""
    rows = labelled_sample(docs, labels, "quality", size).toArrow().to_pandas().sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["label"].tolist())


def scorer(net: ByteCnn) -> Callable[[Column], Column]:
    """A column function giving each whole text's probability (0 to 1) of being worth keeping.
    Null texts are scored as empty ones."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([net.probability(t or "") for t in texts], dtype="float64")

    return score


def keep_good(docs: DataFrame, net: ByteCnn, threshold: float = KEEP_FROM) -> DataFrame:
    """The documents scored at ``threshold`` or higher, with all their columns."""
    return docs.where(scorer(net)(F.col("text")) >= threshold)
