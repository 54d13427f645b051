"""Secret scanning: candidate strings in documents, judged by a random forest that removes false positives.

Candidates are long runs of key characters that hold a digit or change case
inside, and what an announced assignment such as `password=` names, if it is
long or mixes letters and digits. The forest sees a candidate's length, its
character transitions, how much of it looks like dictionary words, the path
(source) it was found under and its neighbouring words, and is trained on
labelled findings. Everything runs as DataFrame operations.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import free_name, read_table, stored, words

#: A finding's value: any run of at least 12 key characters in a word, or the shorter value of an announced assignment.
VALUE = r"[A-Za-z0-9+/_-]{12,}"
PASSWORD = r"[^\s\"'`&,;:=<>(){}\[\]]{6,}"
#: What random keys have and plain words lack.
MIXED = "[0-9]|[a-z][A-Z]"
#: The last name in front of a value, with the signs between them.
NAME = r"[\w.-]+[^\w.-]*$"
#: Words that announce a credential, and prefixes that providers give their keys.
ANNOUNCED = r"(?i)(password|passwd|pwd|secret|token|api_?key|access_?key|auth)"
ASSIGNED = ANNOUNCED + r"[\w.-]*[^\w=:]*[=:]"
INLINE = f"(?<=(?i:password|passwd|pwd|secret|token|key|auth)[\"']{{0,1}}[=:][\"']{{0,1}}){PASSWORD}"
ISSUED = r"^(AKIA[0-9A-Z]{12,}|gh[pousr]_[A-Za-z0-9]{20,}|sk_live_[A-Za-z0-9]{16,}|xox[abp]-[A-Za-z0-9-]{10,})$"
#: The forest is trained on at most this many labelled findings of each kind, chosen by hash.
LABELLED_FINDINGS = 20_000
#: Word endings that make up at least this share of the corpus count as known; there are at most 1 / share of them.
KNOWN_SHARE = 0.0002
MASK = "[SECRET]"
FEATURES = ["length", "to_digit", "to_letter", "to_upper", "digits", "uppers", "coverage", "path", "announced", "before", "after"]


def candidates(docs: DataFrame, doc_id="doc_id", text="text", path="source") -> DataFrame:
    """(doc_id, path, place, value, word, before, after) of every candidate; `place` counts words from 0.

    A word may hold several, as in minified JSON, URLs and lists of settings.
    `before` is the name in front of the value, in the same word if it has one.
    """
    w = words(F.col("body"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body"), F.col(path).alias("path"))
    rows = rows.select("doc_id", "path", w.alias("w"))

    def likely(x: Column, i: Column) -> Column:
        """Cheap tests that every word with a candidate passes: it looks random, or an assignment is in or before it."""
        last = F.get("w", i - 1)
        assigned = x.contains("=") | x.contains(":") | last.endswith("=") | last.endswith(":")
        return ((F.length(x) >= 12) & x.rlike(MIXED)) | ((F.length(x) >= 6) & F.coalesce(assigned, F.lit(False)))

    places = F.transform("w", lambda x, i: F.when(likely(x, i), i))
    found = rows.select("doc_id", "path", "w", F.explode(F.filter(places, lambda i: i.isNotNull())).alias("place"))

    def near(offset):
        return F.coalesce(F.get("w", F.col("place") + offset), F.lit(""))

    # `token = "value"`: the name stands two words before the value.
    named = F.when(near(-1).rlike("^[=:]+$"), F.concat(near(-2), near(-1))).otherwise(near(-1))
    found = found.select("doc_id", "path", "place", near(0).alias("word"), named.alias("before"), near(1).alias("after"))
    # Right after an announced assignment, shorter runs count from the start of the word.
    announced = F.col("before").rlike(ASSIGNED + r"\W*$")
    found = found.withColumn("shape", F.when(announced, f"{VALUE}|{PASSWORD}").otherwise(f"{VALUE}|{INLINE}"))
    # Splitting at the values leaves the text between them: piece n stands right before value n.
    values, between = F.expr("regexp_extract_all(word, shape, 0)"), F.expr("split(word, shape)")
    pairs = F.transform(
        values,
        lambda v, n: F.struct(
            v.alias("value"), F.concat(F.when(n > 0, F.get(values, n - 1)).otherwise(""), F.get(between, n)).alias("lead")
        ),
    )
    found = found.withColumn("pair", F.explode(pairs)).select("*", "pair.*")
    name = F.regexp_extract("lead", NAME, 0)
    found = found.withColumn("before", F.when(name != "", name).otherwise(F.concat("before", "lead")))
    v, assigned = F.col("value"), F.col("before").rlike(ASSIGNED)
    long = (F.length(v) >= 12) & (v.rlike(MIXED) | assigned)
    return found.where(long | (assigned & v.rlike("[0-9]") & v.rlike("[A-Za-z]"))).drop("pair", "lead", "shape")


def known_endings(docs: DataFrame, text="text") -> list[str]:
    """The three-letter word endings that are common in the whole corpus."""
    ends = docs.select(F.explode(words(F.col(text))).alias("w")).select(F.lower(F.substring("w", -3, 3)).alias("e"))
    counts = stored(ends.groupBy("e").count(), "endings")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return sorted(r["e"] for r in counts.where(F.col("count") >= max(1.0, KNOWN_SHARE * total)).collect())


def features(found: DataFrame, known: list[str]) -> DataFrame:
    """Adds the forest's inputs to candidates."""
    v = F.col("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(v, F.lit(pattern)) / F.length(v)

    grams = F.transform(F.sequence(F.lit(1), F.length(v) - 2), lambda i: F.lower(F.substring(v, i, F.lit(3))))
    hits = F.size(F.filter(grams, lambda g: F.array_contains(F.lit(known or [""]), g)))
    return found.withColumns(
        {
            "f_length": F.length(v),
            "f_to_digit": share("[A-Za-z](?=[0-9])"),
            "f_to_letter": share("[0-9](?=[A-Za-z])"),
            "f_to_upper": share("[a-z](?=[A-Z])"),
            "f_digits": share("[0-9]"),
            "f_uppers": share("[A-Z]"),
            "f_coverage": hits / F.size(grams),
            "f_path": F.pmod(F.xxhash64(F.coalesce("path", F.lit(""))), F.lit(64)),
            "f_announced": F.col("before").rlike(r"[=:]\W*$").cast("int"),
            "f_before": F.pmod(F.xxhash64(F.lower("before")), F.lit(64)),
            "f_after": F.pmod(F.xxhash64(F.lower("after")), F.lit(64)),
        }
    )


def labelled_findings(found: DataFrame) -> DataFrame:
    """Candidates whose nature is certain, with `label`: 1 for issued or announced credentials, 0 for the rest.

    Certain negatives are numbers, and words that neither stand after an
    assignment nor carry a provider's prefix.
    """
    credential = F.col("value").rlike(ISSUED) | F.col("before").rlike(ASSIGNED)
    plain = F.col("value").rlike("^[0-9+-]+$") | ~F.concat("before", "word").rlike("[=:]")
    return found.withColumn("label", F.when(credential, 1.0).when(plain, 0.0)).where("label is not null")


def judge(found: DataFrame, labelled: DataFrame, known: list[str]) -> DataFrame:
    """`found` with `probability` and `is_secret`, from a forest trained on `labelled` (candidates with a label).

    Both kinds weigh the same in training, however rare one of them is. With
    labels of one kind only, every candidate gets that kind.
    """
    order = F.xxhash64("value", "doc_id", "place"), "value"
    negative, positive = (labelled.where(F.col("label") == k).orderBy(*order).limit(LABELLED_FINDINGS) for k in (0.0, 1.0))
    chosen = negative.union(positive)
    inputs = VectorAssembler(inputCols=[f"f_{x}" for x in FEATURES], outputCol="inputs", handleInvalid="keep")
    train = stored(features(chosen, known), "findings")
    kinds = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    rows = features(found, known)
    if len(kinds) < 2:
        out = rows.withColumn("probability", F.lit(max(kinds, default=0.0)))
    else:
        weight = F.when(F.col("label") == 1, max(kinds.values()) / kinds[1.0]).otherwise(max(kinds.values()) / kinds[0.0])
        forest = RandomForestClassifier(
            featuresCol="inputs", labelCol="label", weightCol="weight", numTrees=20, maxDepth=6, seed=1, probabilityCol="chances"
        ).fit(inputs.transform(train).withColumn("weight", weight))
        out = forest.transform(inputs.transform(rows)).withColumn("probability", vector_to_array("chances")[1])
    return out.select(*found.columns, "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def find_secrets(docs: DataFrame, doc_id="doc_id", text="text", path="source") -> DataFrame:
    """Every candidate of `docs` with its verdict: doc_id, place, value, probability, is_secret.

    Null, empty and blank texts have no candidates; repeated rows repeat
    theirs. Null paths count as one path.
    """
    found = stored(candidates(docs, doc_id, text, path), "candidates")
    out = judge(found, labelled_findings(found), known_endings(docs, text))
    return out.select("doc_id", "place", "value", "probability", "is_secret")


def mask_secrets(docs: DataFrame, doc_id="doc_id", text="text", path="source") -> DataFrame:
    """`docs` with every secret replaced by MASK; all rows and columns stay, and other text is untouched."""
    hits, key = free_name(docs, "secrets"), free_name(docs, "key")
    found = find_secrets(docs, doc_id, text, path).where("is_secret")
    found = found.groupBy(F.col("doc_id").alias(key)).agg(F.sort_array(F.collect_set("value"), asc=False).alias(hits))
    out = docs.join(found, docs[doc_id].eqNullSafe(found[key]), "left")
    clean = F.aggregate(hits, F.col(text), lambda t, s: F.replace(t, s, F.lit(MASK)))
    return out.withColumn(text, F.coalesce(clean, F.col(text))).select(*docs.columns)


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate string of the documents, with the probability that it is a secret."""
    return find_secrets(read_table(spark, root, "documents"))
