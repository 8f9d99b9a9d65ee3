"""Text quality by weak supervision: many unsure rules, weighed by how accurate they prove to be.

Each rule votes good or bad on a document, or abstains.  Expectation-maximisation
over how often the votes occur together estimates, without labels, how each rule
votes on good and on bad text; a document's posterior probability of being good
follows from its votes.  One clumsy rule can thus not reject a document alone.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from ledgerlens.llm.tables import codes_of, documents, written_once
from ledgerlens.session import write_and_read

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capital_words", "n_marks", "n_plain_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _share(part: str, whole: str = "n_words") -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """For each rule, when it votes bad and when good; otherwise it abstains.

    Most can only tell one kind of bad text, so they abstain on all the rest.
    """
    never = F.lit(False)
    length = _share("word_chars")
    return {
        "symbols": (_share("n_symbols") > 0.1, never),
        "odd marks": (_share("n_marks") > 0.2, never),
        "marked words": (_share("n_plain_words") < 0.6, _share("n_plain_words") > 0.8),
        "repeated lines": (_share("n_dup_lines") > 0.03, never),
        "repeated phrases": (_share("n_repeat_words") > 0.3, never),
        "capitals": (_share("n_capital_words") > 0.4, never),
        "word length": ((length < 2.5) | (length > 14), (length >= 3.5) & (length <= 11)),
    }


def _features(text: str) -> tuple[int, ...]:
    words = text.encode().split()
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    repeated = 0
    if n > 3:
        c = codes_of(words)
        triples = (c[:-2] * np.uint64(3) + c[1:-1]) * np.uint64(0x9E3779B97F4A7C15) + c[2:]
        ordered = np.sort(triples)
        if len(twice := ordered[1:][ordered[1:] == ordered[:-1]]):
            at = np.flatnonzero(np.isin(triples, twice))
            repeated = len(np.unique(np.concatenate([at, at + 1, at + 2])))
    count = text.count
    return (
        n, len(text) - sum(map(count, WHITE_SPACE)), sum(map(count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
        sum(map(str.isupper, text.split())), sum(map(count, "!?_=~^{}[]\\#*$%&|<>")),
        sum(map(str.isalpha, text.replace(",", "").replace(".", "").split())),
    )


def features(text: Column) -> Column:
    """Counts that the rules judge, as a struct of FEATURES; all 0 for a NULL text."""
    schema = StructType()
    for name in FEATURES:
        schema.add(name, "long")

    @pandas_udf(schema)
    def compute(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_features(t or "") for t in texts], columns=FEATURES, dtype="int64")

    return compute(text)


# How a rule that is somewhat better than chance votes on bad and on good text: bad, abstains, good.
EXPECTED = np.array([[0.5, 0.4, 0.1], [0.02, 0.49, 0.49]])


def fit_votes(votes: np.ndarray, count: np.ndarray, steps: int = 200, trust: float = 0.01) -> np.ndarray:
    """Posterior probability of good text for each row of ``votes`` (-1 bad, 0 abstains, 1 good), seen ``count`` times.

    Every step takes how each rule votes on good and on bad text from the present
    posteriors, then the posteriors from that.  EXPECTED counts like a share
    ``trust`` of the documents in each class, so that the classes keep their meaning.
    """
    one_hot = (votes[:, :, None] == np.array([-1, 0, 1])).astype(float)
    prior = trust * count.sum() + 1
    good = np.where(votes.min(axis=1, initial=0) < 0, 0.3, 0.9)
    for _ in range(steps):
        odds = np.log((good @ count + prior) / ((1 - good) @ count + prior)) * np.ones(len(votes))
        for weight, expected, sign in (((1 - good) * count, EXPECTED[0], -1), (good * count, EXPECTED[1], 1)):
            seen = np.einsum("i,ijk->jk", weight, one_hot) + prior * expected
            odds += sign * np.einsum("ijk,jk->i", one_hot, np.log(seen / seen.sum(axis=1, keepdims=True)))
        before, good = good, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    return good


def judge(counted: DataFrame) -> DataFrame:
    """``counted`` (any columns and FEATURES) with ``base_failed``, ``quality`` (a probability) and ``kept``.

    The votes of all rows are counted by pattern; there are at most 3 to the
    power of the number of rules, and only these counts reach the driver.
    """
    vote = [F.when(bad, "-").when(good, "+").otherwise("0") for bad, good in rules().values()]
    patterns = counted.groupBy(F.concat(*vote).alias("votes")).count().orderBy("votes").collect()
    value = {"-": -1, "0": 0, "+": 1}
    quality = fit_votes(np.array([[value[v] for v in p.votes] for p in patterns]).reshape(len(patterns), len(vote)), np.array([p["count"] for p in patterns], float))
    known = F.create_map(*map(F.lit, chain(*((p.votes, float(q)) for p, q in zip(patterns, quality))))) if patterns else F.create_map(F.lit(""), F.lit(0.0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed).withColumn("quality", known[F.concat(*vote)])
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with a column text) that pass the base rules and are probably good text.

    A NULL, empty or very short text fails the base rules.  Ids play no part, so
    NULL or repeated ones do no harm, and repeated rows fare alike.
    """
    counted = written_once(docs, "quality", f=features(F.col("text"))).select("row", "f.*")
    return judge(counted).filter("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: what the rules count, whether it fails the base rules, its quality and whether it is kept."""
    docs = documents(spark, tables_dir).select("doc_id", features(F.col("text")).alias("f")).select("doc_id", "f.*")
    judged = judge(write_and_read(spark, docs, "quality"))
    return judged.select("doc_id", *FEATURES[:5], "base_failed", "kept", "quality")
