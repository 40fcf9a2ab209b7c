"""Credentials in text: a generous pattern proposes, and a random forest removes false alarms.

The forest sees a candidate's length, how its characters change from one to the next, how much of
it is dictionary words, and how the words of its path and on either side of it lean. MLlib fits it
on labelled findings, and its trees become ``CASE`` expressions, so the scan runs no Python.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    row_number,
    split,
    transform,
    when,
    xxhash64,
)

from panelrisk.llm.training import sample_texts
from panelrisk.operators.forest import Encoder, ForestParams, train_forest
from panelrisk.sources.models import forest_nodes
from panelrisk.storage import materialize

SCORE_THRESHOLD = 0.5
MAX_EXAMPLES = 50_000
FOREST_PARAMS = ForestParams(
    max_bins=32, max_depth=8, num_trees=20, feature_subset="onethird"
)

# Words that identifiers and placeholders are commonly made of, and random keys are not.
DICTIONARY = """
    access account admin api app auth backup base bucket build cache change class client cloud
    cluster code config connect content context controller create data default delete demo deploy
    dev dummy enable error event example factory fake field file fixture format get group handler
    here host image index input insert internal item key list load local log login main manager
    message mock model module name node number object output package page pass path placeholder
    private prod project provider public read redacted release replace report request resource
    response result sample secret server service session set source stage store string system
    table task test token type update user value version view with word worker write your
""".split()

# How some vendors' keys begin.
VENDOR_PREFIXES = "AKIA|ASIA|AIza|gh[oprsu]_|[rs]k_live_|xox[abprs]-"

# A run of 16 or more key characters with a digit or such a prefix, or an assigned, quoted value.
_KEY_CHAR_PATTERN = "[A-Za-z0-9_+/-]"
_KEY_TOKEN_PATTERN = rf"(?={_KEY_CHAR_PATTERN}{{16}})(?=[A-Za-z_+/-]*+[0-9]|{VENDOR_PREFIXES}){_KEY_CHAR_PATTERN}++={{0,2}}"
CANDIDATE_PATTERN = (
    rf"(?<!{_KEY_CHAR_PATTERN})(?:{_KEY_TOKEN_PATTERN}"
    r"""|(?<=["'])(?<=[=:]\s{0,2}["'])[^\s"']{8,}+(?=["']))"""
)

# A URL's credential, or an unquoted value of any length after = or :, each with its lead. What is
# itself assigned to, or is no more than a run that CANDIDATE proposes, is passed over.
_VALUE_END_PATTERN = r"""(?:[\s"']|$|[,;](?:[\s"']|$)|[&,;][\w.-]++=[^\s=])"""
_NON_VALUE_PATTERN = rf"=|(?<=:)//|[\w.+-]++(?:=|:[ \t]*+)[^\s=]|{_KEY_TOKEN_PATTERN}[.)\]}}]*+{_VALUE_END_PATTERN}"
UNQUOTED_VALUE_PATTERN = (
    r"""://(?:[^\s/:@"']*+:)?+[^\s/"']+(?=@)"""
    rf"|[=:][ \t]*+(?!{_NON_VALUE_PATTERN})(?:(?!{_VALUE_END_PATTERN})\S)++"
)
_VALUE_PREFIX_PATTERN = r"^(?:://(?:[^:@]*+:)?|[=:][ \t]*+)"

_CONTEXT_CHARS = 80
_CONTEXT_WORDS = 3
_CONTEXT_COLUMNS = ("path", "before", "after")
_VOCABULARY_SIZE_PER_CONTEXT = 256
_MIN_WORD_COUNT = 10


@dataclass(frozen=True)
class SecretModel:
    """The forest as SQL over the features, and what those need.

    ``leans`` tells, per place, how much likelier than usual a secret is where a word stands.
    """

    dictionary: tuple[str, ...]
    leans: dict[str, dict[str, float]]
    forest_sql: str


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = MAX_EXAMPLES,
) -> SecretModel:
    """Fit on at most ``max_examples`` rows of ``find_candidates`` with a ``label``, 1 for a secret.

    Rows without a value or a label are ignored. Without any example, every candidate scores 1.
    """
    usable = findings.filter("value != '' AND label IN (0, 1)")
    examples = usable.selectExpr("value AS text", *_CONTEXT_COLUMNS, "label")
    sample = sample_texts(examples, max_examples).withColumnRenamed("text", "value")

    leans = _fit_word_weights(sample)
    described, columns = _with_features(sample, dictionary, leans, ["label"])
    forest = train_forest(
        materialize(described), FOREST_PARAMS, Encoder(tuple(columns))
    )
    if forest.model is None:
        return SecretModel(tuple(dictionary), leans, "1D")

    trees: list[dict[int, Row]] = [{} for _ in range(FOREST_PARAMS.num_trees)]
    for node in forest_nodes(findings.sparkSession, forest).collect():
        trees[node.tree_no][node.node_no] = node
    votes = " + ".join(_tree_to_sql(tree, tree[0], columns) for tree in trees)
    return SecretModel(tuple(dictionary), leans, f"({votes}) / {len(trees)}")


def find_candidates(docs: DataFrame) -> DataFrame:
    """Each ``value`` of ``CANDIDATE`` or ``UNQUOTED`` in a ``text``, with ``doc_id`` and ``path``.

    ``start`` counts code points from 0; ``before`` and ``after`` hold the text beside the value.
    Splitting at the pattern gives the gaps between matches, whose lengths add up to the positions.
    The patterns are searched apart, so a key inside an unquoted value is a candidate of its own.
    """
    document = ["doc_id", "path", "text_hash", "pattern_no"]
    is_unquoted = col("pattern_no") == 1
    found = (
        regexp_extract_all("text", lit(pattern), 0)
        for pattern in (CANDIDATE_PATTERN, UNQUOTED_VALUE_PATTERN)
    )
    between = when(is_unquoted, split("text", UNQUOTED_VALUE_PATTERN)).otherwise(
        split("text", CANDIDATE_PATTERN)
    )
    # The generators keep the filters from running the pattern again.
    values = posexplode(array(*found)).alias("pattern_no", "values")
    gaps = explode(array(between)).alias("gaps")
    matches = (
        docs.select("doc_id", "path", "text", values)
        .filter("size(values) > 0")
        .withColumn("text_hash", xxhash64("text"))
        .select(*document, "values", gaps)
        .selectExpr(*document, "gaps", "posexplode(values) AS (place, whole)")
        .withColumn(
            "lead",
            when(
                is_unquoted, regexp_extract("whole", _VALUE_PREFIX_PATTERN, 0)
            ).otherwise(""),
        )
        .selectExpr(
            *document,
            "place",
            "substr(whole, length(lead) + 1) AS value",
            "length(gaps[place]) + length(whole) AS advance",
            f"right(concat(gaps[place], lead), {_CONTEXT_CHARS}) AS before",
            f"left(gaps[place + 1], {_CONTEXT_CHARS}) AS after",
        )
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy(*document).orderBy("place"))
    start = (end - length("value")).alias("start")
    return matches.select("doc_id", "path", start, "value", "before", "after")


def scan_secrets(
    docs: DataFrame, model: SecretModel, cutoff: float = SCORE_THRESHOLD
) -> DataFrame:
    """Judge every candidate in rows of ``doc_id``, ``path`` and ``text``.

    A finding has ``start`` and ``end`` (code points, end excluded), a ``preview`` that gives the
    value's first characters only, its ``score`` and ``is_secret``, which holds from ``cutoff`` up.

    Null and empty texts have no findings, and long ones are searched to their end. A null path
    has no words, and a null id is carried along. Repeated rows are reported once. Other columns
    are ignored, and no rows give no rows.
    """
    kept = [
        "doc_id",
        "path",
        "start",
        "start + length(value) AS end",
        "left(value, 4) AS preview",
    ]
    described, columns = _with_features(
        find_candidates(docs), model.dictionary, model.leans, kept
    )
    # Stored features cannot be inlined into each of the forest's many comparisons.
    scored = materialize(described).withColumn("score", expr(model.forest_sql))
    return scored.drop(*columns).withColumn("is_secret", col("score") >= cutoff)


def _with_features(
    candidates: DataFrame,
    dictionary: Sequence[str],
    leans: dict[str, dict[str, float]],
    kept: Sequence[str],
) -> tuple[DataFrame, list[str]]:
    """The expressions ``kept`` and the features, with the features' names."""
    longest_first = sorted(dictionary, key=len, reverse=True)
    known = "|".join(re.escape(word.lower()) for word in longest_first)
    prepared = candidates.withColumns(
        {
            "codes": expr("transform(split(value, ''), c -> ascii(c))"),
            "unknown": regexp_replace(lower("value"), known, ""),
            **{
                f"{place}_leans": _lookup_word_weights(place, own)
                for place, own in leans.items()
            },
        }
    )

    def share_of(pattern: str) -> str:
        return f"regexp_count(value, '{pattern}') / length(value)"

    def share_of_steps(step: int) -> str:
        return f"size(filter(codes, (c, i) -> c - get(codes, i - 1) = {step})) / length(value)"

    features = {
        "length": "length(value)",
        "digits": share_of("[0-9]"),
        "capitals": share_of("[A-Z]"),
        "symbols": share_of("[^A-Za-z0-9]"),
        "hex_digits": share_of("[0-9A-Fa-f]"),
        "class_changes": share_of("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "repeating_steps": share_of_steps(0),
        "counting_steps": share_of_steps(1),
        "vendor_prefix": f"value RLIKE '^({VENDOR_PREFIXES})'",
        "url_credential": "coalesce(before RLIKE '://[^/ ]*$' AND after LIKE '@%', false)",
        "distinct_characters": "size(array_distinct(codes))",
        "dictionary_coverage": "1 - length(unknown) / length(value)",
    }
    for place in leans:
        features[f"{place}_for"] = f"greatest(array_max({place}_leans), 0)"
        features[f"{place}_against"] = f"least(array_min({place}_leans), 0)"
    typed = (f"CAST({sql} AS double) AS {name}" for name, sql in features.items())
    return prepared.selectExpr(*kept, *typed), list(features)


def _extract_context_words(place: str) -> Column:
    """All words of the path, or the nearest ones on one side. ``camelCase`` makes two words."""
    parted = regexp_replace(coalesce(place, lit("")), r"(?<=\p{Ll})(?=\p{Lu})", " ")
    words = regexp_extract_all(lower(parted), lit(r"\p{L}+"), 0)
    if place == "path":
        return words
    return F.slice(reverse(words) if place == "before" else words, 1, _CONTEXT_WORDS)


def _lookup_word_weights(place: str, leans: dict[str, float]) -> Column:
    entries = ", ".join(f"'{word}', {lean!r}D" for word, lean in leans.items())
    known = expr(f"CAST(map({entries}) AS map<string, double>)")
    return transform(_extract_context_words(place), lambda word: known[word])


def _fit_word_weights(sample: DataFrame) -> dict[str, dict[str, float]]:
    """For each place's commonest words, their share of secrets less that of all examples."""
    words = create_map(
        *(
            part
            for p in _CONTEXT_COLUMNS
            for part in (lit(p), _extract_context_words(p))
        )
    )
    commonest_first = Window.partitionBy("place").orderBy(desc("count"), "word")
    counted = (
        sample.select("label", explode(words).alias("place", "words"))
        .selectExpr("label", "place", "explode(array_distinct(words)) AS word")
        .groupBy("place", "word")
        .agg(count("*").alias("count"), avg("label").alias("share"))
        .withColumn("rank", row_number().over(commonest_first))
        .filter(
            f"count >= {_MIN_WORD_COUNT} AND rank <= {_VOCABULARY_SIZE_PER_CONTEXT}"
        )
        .collect()
    )
    (usual,) = sample.agg(avg("label")).first()
    return {
        p: {r.word: r.share - usual for r in counted if r.place == p}
        for p in _CONTEXT_COLUMNS
    }


def _tree_to_sql(tree: dict[int, Row], node: Row, columns: Sequence[str]) -> str:
    if node.split_rule is None:
        return f"{node.label_counts[1] / sum(node.label_counts)!r}D"
    left, right = (
        _tree_to_sql(tree, tree[n], columns)
        for n in (node.left_child, node.right_child)
    )
    test = f"{columns[node.split_rule.feature_index]} <= {node.split_rule.threshold!r}D"
    return f"CASE WHEN {test} THEN {left} ELSE {right} END"
