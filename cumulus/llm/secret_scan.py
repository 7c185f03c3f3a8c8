"""Search for secrets in documents, with a random forest that sorts out false findings.

All of it is DataFrame functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of the shortest candidate.
LEAST_LENGTH = 16
#: Labelled texts that training takes at most.
TRAINING_TEXTS = 50_000

# Common parts of names, paths and hosts; secrets hardly hold any.
DICTIONARY = ("about account admin address archive assets backup build cache class client common config content core data "
              "default demo docs domain download example file files final format group home html image images index "
              "info install item lang lib list local login mail main media member message model module name news "
              "object online order page phone photo post print product profile project public release report "
              "resource result search server service share site source static store style support system table temp "
              "test text thread title tool update upload user value version video view window world www").split()
SECRET_NAMES = "token|secret|password|passwd|pwd|api|apikey|key|auth|bearer|credential|credentials|private"
HARMLESS_NAMES = "commit|revision|sha|sha1|sha256|md5|checksum|digest|etag|uuid|guid|id|hash|build|version|order|invoice|card"

FEATURES = {
    "length": "length(candidate)",
    "digits": "regexp_count(candidate, '[0-9]') / length(candidate)",
    "capitals": "regexp_count(candidate, '[A-Z]') / length(candidate)",
    "signs": "regexp_count(candidate, '[^A-Za-z0-9]') / length(candidate)",
    "letter_to_digit": "regexp_count(candidate, '[A-Za-z](?=[0-9])') / length(candidate)",
    "digit_to_letter": "regexp_count(candidate, '[0-9](?=[A-Za-z])') / length(candidate)",
    "case_changes": "regexp_count(candidate, '[a-z](?=[A-Z])|[A-Z](?=[a-z])') / length(candidate)",
    "repeats": "regexp_count(candidate, '(.)(?=\\\\1)') / length(candidate)",
    "vowel_pairs": "regexp_count(lower(candidate), '[aeiou](?=[b-df-hj-np-tv-z])') / length(candidate)",
    "distinct": "size(array_distinct(split(candidate, ''))) / length(candidate)",
    "dictionary": f"1 - length(regexp_replace(lower(candidate), '{'|'.join(DICTIONARY)}', '')) / length(candidate)",
    "path": "regexp_count(candidate, '[/\\\\\\\\.]') + cast(before rlike '[/\\\\\\\\]$' as int)",
    "address": "cast(candidate rlike '@|^[0-9.:]+$' as int)",
    "assigned": "cast(before rlike '[=:]\\\\s*[\"'']?$' as int)",
    "secret_name": f"cast(lower(before) rlike '(^|[^a-z])({SECRET_NAMES})([^a-z]|$)' as int)",
    "harmless_name": f"cast(lower(before) rlike '(^|[^a-z0-9])({HARMLESS_NAMES})([^a-z0-9]|$)' as int)",
    "secret_name_after": f"cast(lower(after) rlike '(^|[^a-z])({SECRET_NAMES})([^a-z]|$)' as int)",
    "harmless_name_after": f"cast(lower(after) rlike '(^|[^a-z0-9])({HARMLESS_NAMES})([^a-z0-9]|$)' as int)",
    "file_after": "cast(lower(after) rlike '^[^ ]* *[*]?[a-z0-9_.-]+[.][a-z][a-z0-9]{1,4}( |$)' as int)",
    "quoted": "cast(before rlike '[\"''`]$' and after rlike '^[\"''`]' as int)",
}


def candidates(texts: DataFrame) -> DataFrame:
    """The texts' columns but text, and place, candidate, before and after for each string that may be a secret.

    Those are runs of letters, digits and + / = _ . : @ ~ - of at least 16 characters with a
    digit in them; a word may hold several.  place counts the words before it.  before and
    after hold up to three neighbours and the signs around them: other such runs of its
    word, with or without a digit, then words.  Null and empty texts have none.
    """
    others = [c for c in texts.columns if c != "text"]
    run = f"[A-Za-z0-9+/=_.:@~-]{{{LEAST_LENGTH},}}"
    words = texts.where(f"text rlike '{run}'").selectExpr(*(f"`{c}`" for c in others), "split(text, '\\\\s+') words")
    found = words.selectExpr("*", f"""explode(filter(transform(words, (w, i) -> struct(i as place, w as word)),
        x -> length(x.word) >= {LEAST_LENGTH} and x.word rlike '[0-9]' and x.word rlike '{run}')) hit""")
    # A long word may hold many runs, so each takes only its neighbours along, never the whole word.
    runs = found.selectExpr(
        *(f"`{c}`" for c in others), "hit.place", "slice(words, greatest(hit.place - 2, 1), least(hit.place, 3)) ahead",
        "slice(words, hit.place + 2, 3) behind", f"regexp_extract_all(hit.word, '{run}', 0) runs",
        f"split(hit.word, '{run}', -1) gaps").selectExpr("*", "posexplode(runs) as (i, candidate)").where("candidate rlike '[0-9]'")
    near = runs.selectExpr("*", "least(i, 3) n_before", "least(size(runs) - 1 - i, 3) n_after")
    return near.selectExpr(
        *(f"`{c}`" for c in others), "place", "candidate",
        """concat_ws(' ', slice(ahead, greatest(size(ahead) - 2 + n_before, 1), greatest(least(size(ahead), 3 - n_before), 0)),
            concat(array_join(flatten(zip_with(slice(gaps, i - n_before + 1, n_before), slice(runs, i - n_before + 1, n_before),
                                               (gap, run) -> array(gap, run))), ''), gaps[i])) before""",
        """concat_ws(' ', nullif(concat(gaps[i + 1], array_join(flatten(zip_with(
                slice(runs, i + 2, n_after), slice(gaps, i + 3, n_after), (run, gap) -> array(run, gap))), '')), ''),
            slice(behind, 1, 3 - n_after)) after""")


def _with_features(found: DataFrame) -> DataFrame:
    return found.withColumns({f"f_{name}": F.expr(sql).cast("double") for name, sql in FEATURES.items()})


def learn_secrets(labelled: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel | None:
    """A forest from labelled findings: text (the finding with its surroundings) and secret (0 or 1).

    None if no finding has a label.
    """
    known = labelled.where("secret in (0, 1)").select("text", F.col("secret").cast("double")).limit(TRAINING_TEXTS)
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=trees, maxDepth=depth, seed=7)
    columns = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features")
    found = candidates(known)
    return None if found.isEmpty() else Pipeline(stages=[columns, forest]).fit(_with_features(found))


def scan_for_secrets(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(doc_id, place, candidate, before, after, score, secret) for every candidate in every document.

    score is the forest's share of votes for a secret; secret is whether it is over a half.
    Without a model nothing can be told to be a false finding, so every score is 1.  An
    empty table gives no rows, and other columns are ignored.
    """
    found = candidates(docs.select("doc_id", F.col("text").cast("string")))
    scored = model.transform(_with_features(found)) if model else found
    # A forest that saw only findings without a secret has one class.
    score = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)) if model else F.lit(1.0)
    return scored.select("doc_id", "place", "candidate", "before", "after", score.alias("score"),
                         (score > 0.5).alias("secret"))
