"""Learned matching of customer identifiers that hashing keeps apart.

A hashed IRI joins records only when their key text (e-mail and domain)
agrees exactly, so one person whose records differ in a key field (a system
without a domain, a legacy identifier known only to the knowledge graph)
ends up under several IRIs.  This module proposes ``owl:sameAs`` links
between such IRIs:

* ``customer_profiles``: one row per IRI with its normalized e-mail, domain,
  name and status, gathered from every system that holds it.
* ``blocked_pairs``: candidate pairs that share a blocking key (e-mail, name,
  or one of them with another field).  Each block is linked as a star to its
  smallest IRI, so a block of ``k`` IRIs yields ``k - 1`` pairs, never all
  ``k * (k - 1) / 2``.
* ``reviewed_record_pairs``: pairs of records that data stewards have
  decided to be one person or two.
* ``train_matcher`` fits a logistic regression on the likeness of e-mail,
  domain, name and status with MLlib and reports precision and recall on a
  held-out fifth of the reviewed pairs; the fitted ``Matcher`` scores pairs
  with a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.iri import normalize_text
from lakeworks.operators.identity import decided_pairs

PROFILE_COLUMNS = ["iri", "email", "domain", "name", "status", "systems"]
COMPARED = ["email", "domain", "name", "status"]
FEATURES = ["email_agree", "email_conflict", "domain_agree", "domain_conflict", "name_jaccard", "name_edit",
            "name_missing", "status_agree", "status_conflict"]
# Fields whose values, taken together, propose pairs.
BLOCKS = [("email",), ("name",), ("email", "name"), ("name", "domain"), ("name", "status")]


def normalized_name(name: Column) -> Column:
    """Lower-cased name, stripped, inner white space collapsed to one space."""
    return F.nullif(F.regexp_replace(normalize_text(name), r"\s+", " "), F.lit(""))


def normalized_status(status: Column) -> Column:
    """Status word: the fragment of a status IRI or the literal, lower-cased."""
    return F.nullif(normalize_text(F.substring_index(status, "#", -1)), F.lit(""))


def comparable_fields() -> list[Column]:
    """The compared fields of raw records, normalized; empty texts are null."""
    return [F.nullif(normalize_text(F.col("email")), F.lit("")).alias("email"),
            F.nullif(normalize_text(F.col("domain")), F.lit("")).alias("domain"),
            normalized_name(F.col("name")).alias("name"), normalized_status(F.col("status")).alias("status")]


def customer_profiles(observations: DataFrame) -> DataFrame:
    """One row per IRI from observations ``iri, system, email, domain, name,
    status`` (raw texts); repeated values from several systems collapse."""
    obs = observations.select("iri", "system", *comparable_fields())
    return (obs.groupBy("iri")
               .agg(F.min("email").alias("email"), F.max("domain").alias("domain"),
                    F.min("name").alias("name"), F.max("status").alias("status"),
                    F.array_sort(F.collect_set("system")).alias("systems")))


def blocked_pairs(profiles: DataFrame) -> DataFrame:
    """Candidate pairs ``iri_a < iri_b`` with the block that proposed them.

    Blocks are equal values of the fields in ``BLOCKS``.  Every member of a
    block is paired with the block's smallest IRI; the block minimum is a
    partial aggregation, so a very large block costs one row per member.
    The finer blocks compare members of a common name with others than its
    smallest IRI.
    """
    def block(fields: tuple[str, ...]) -> Column:  # null when a field is
        return F.concat(F.lit("+".join(fields) + ":"), F.to_json(F.array(*fields)), *(F.substring(f, 1, 0) for f in fields))

    keys = profiles.select("iri", F.explode(F.array(*map(block, BLOCKS))).alias("block"))
    keys = keys.where(F.col("block").isNotNull()).distinct()
    anchors = keys.groupBy("block").agg(F.min("iri").alias("anchor"))
    star = (keys.join(anchors, "block").where(F.col("iri") != F.col("anchor"))
                .select(F.col("anchor").alias("iri_a"), F.col("iri").alias("iri_b"),
                        F.substring_index("block", ":", 1).alias("block")))
    return star.groupBy("iri_a", "iri_b").agg(F.array_sort(F.collect_set("block")).alias("blocks"))


def pair_features(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Similarity features of pairs whose sides carry the compared fields
    under the prefixes ``a_`` and ``b_`` after joining ``left`` and ``right``.

    A field that a side lacks neither agrees nor conflicts."""
    both = pairs.join(left, "iri_a").join(right, "iri_b")
    a_tokens = F.array_distinct(F.split(F.col("a_name"), " "))
    b_tokens = F.array_distinct(F.split(F.col("b_name"), " "))
    jaccard = (F.size(F.array_intersect(a_tokens, b_tokens))
               / F.size(F.array_union(a_tokens, b_tokens)))
    edit = F.levenshtein(F.col("a_name"), F.col("b_name"))
    missing = F.col("a_name").isNull() | F.col("b_name").isNull()
    same = {f"{field}_{outcome}": F.coalesce(equal, F.lit(False)).cast("double")
            for field in ("email", "domain", "status")
            for outcome, equal in (("agree", F.col(f"a_{field}") == F.col(f"b_{field}")),
                                   ("conflict", F.col(f"a_{field}") != F.col(f"b_{field}")))}
    return both.withColumns({
        **same,
        "name_jaccard": F.when(missing, 0.0).otherwise(jaccard.cast("double")),
        "name_edit": F.when(missing | (edit < 0), 0.0).otherwise(
            1.0 - edit / F.greatest(F.length("a_name"), F.length("b_name"), F.lit(1))),
        "name_missing": missing.cast("double"),
    })


def _sides(profiles: DataFrame, cols: list[str], key: str = "iri") -> tuple[DataFrame, DataFrame]:
    left = profiles.select(F.col(key).alias("iri_a"), *[F.col(c).alias(f"a_{c}") for c in cols])
    right = profiles.select(F.col(key).alias("iri_b"), *[F.col(c).alias(f"b_{c}") for c in cols])
    return left, right


def reviewed_record_pairs(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs of customer records with their features and the stewards' newest
    decision as ``label`` (1 for one person, 0 for two).

    ``records`` is the result of ``identity.customer_records``; pairs with a
    record that it lacks, and those still undecided, are left out.
    """
    fields = records.select(F.struct("system", "id").alias("rid"),
                            *(F.try_element_at("record", F.lit(name)).alias(name) for name in COMPARED))
    left, right = _sides(fields.select("rid", *comparable_fields()), COMPARED, key="rid")
    pairs = decided_pairs(reviews).select(F.col("a").alias("iri_a"), F.col("b").alias("iri_b"),
                                          F.col("same").cast("double").alias("label"))
    return pair_features(pairs, left, right)


@dataclass
class MatcherReport:
    """Held-out quality of a trained matcher at its decision threshold."""
    train_pairs: int
    test_pairs: int
    precision: float
    recall: float
    accuracy: float


@dataclass(frozen=True)
class Matcher:
    """A fitted logistic regression: one weight per feature and an intercept."""
    weights: tuple[float, ...]
    intercept: float
    threshold: float = 0.5

    def score(self) -> Column:
        """Probability that a pair is one entity, as a column expression."""
        margin = F.lit(self.intercept)
        for name, weight in zip(FEATURES, self.weights):
            margin = margin + F.col(name) * F.lit(weight)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def held_out(pairs: DataFrame, fifths: int = 1) -> Column:
    """True for the pairs of the held-out split (``fifths`` of five)."""
    return F.pmod(F.xxhash64("iri_a", "iri_b"), F.lit(5)) < F.lit(fifths)


def train_matcher(labelled: DataFrame, threshold: float = 0.5) -> tuple[Matcher, MatcherReport]:
    """Fit a logistic regression on the feature columns of four fifths of
    the labelled pairs with MLlib and measure it on the remaining fifth.

    Only the fitted weights reach the driver; scoring is a column
    expression, so it runs inside generated code with no vector columns.
    """
    labelled = labelled.persist()
    test_mask = held_out(labelled)
    train, test = labelled.where(~test_mask), labelled.where(test_mask)
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", threshold=threshold,
                           regParam=0.01, maxIter=25)]).fit(train)
    lr = fitted.stages[-1]
    matcher = Matcher(tuple(float(w) for w in lr.coefficients.toArray()), float(lr.intercept), threshold)
    predicted = matcher.score() >= F.lit(threshold)
    positive = F.col("label") == 1.0
    stats = test.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(predicted & positive).alias("tp"),
        F.count_if(predicted).alias("pp"),
        F.count_if(positive).alias("p"),
        F.count_if(predicted == positive).alias("ok")).first()
    n_train = train.count()
    labelled.unpersist()
    tp, pp, p, n = stats["tp"], stats["pp"], stats["p"], stats["n"]
    report = MatcherReport(train_pairs=n_train, test_pairs=n,
                           precision=tp / pp if pp else 0.0, recall=tp / p if p else 0.0,
                           accuracy=stats["ok"] / n if n else 0.0)
    return matcher, report


def propose_same_as(profiles: DataFrame, matcher: Matcher, known_links: DataFrame) -> DataFrame:
    """Candidate pairs of distinct IRIs that no known sameAs link (either
    direction) joins yet, with blocks, both sides' key texts, the matcher
    score and ``proposed`` when the score reaches the matcher's threshold."""
    pairs = blocked_pairs(profiles)
    known = known_links.select(F.least("subject", "object").alias("iri_a"),
                               F.greatest("subject", "object").alias("iri_b")).distinct()
    pairs = pairs.join(known, ["iri_a", "iri_b"], "left_anti")
    left, right = _sides(profiles, COMPARED)
    scored = pair_features(pairs, left, right).withColumn("score", matcher.score())
    return scored.select(
        F.col("iri_a").alias("subject"), F.col("iri_b").alias("object"), "blocks",
        "a_email", "b_email", "a_domain", "b_domain", "a_name", "b_name", "score",
        (F.col("score") >= F.lit(matcher.threshold)).alias("proposed"))
