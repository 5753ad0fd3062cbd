"""Boilerplate lines, found with a log-template tree. Built-in functions only.

The tree has a fixed depth, as in the Drain log parser (He et al., 2017). Tokens that hold a digit
are masked, and a line descends by its number of tokens and then by its leading tokens to a leaf.
Drain clusters a leaf's lines one after another. Here they vote, so no order matters and a crowded
leaf is as parallel as any other:

1. Each token of a line, however long the line is, is a field. It is supported by the texts that
   have it at that position in that leaf.
2. The line's best-supported fields, ``similarity`` of them, are constant; the others are variables.
3. Lines with the same constants have one template. So have all lines whose constants are those of
   most of their leaf.
4. A template that ``min_texts`` different texts have is boilerplate, wherever it occurs.
5. So is a passage, a line too long to coincide by chance, that ``min_passage_texts`` different
   texts have word for word, whatever else is in its leaf.

Lines travel as hashes, counts are summed before they are shuffled, and joins on a frequent line
are salted. Only the wordings of busy leaves are split into tokens, each once. Texts are shuffled at
most twice: to spell out those wordings, and to meet the numbers of the lines that they lose.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"
_IRREGULAR_SPACE = r"\s(?:\s++|(?<! ))"


@dataclass(frozen=True)
class TemplateTree:
    """How lines are parsed into templates, and when a template counts as recurring."""

    min_texts: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7
    """The least share of a line's fields that are constant."""
    passage_tokens: int = 50
    """A line with more tokens than this is a passage."""
    min_passage_texts: int = 2


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """``docs`` with the lines of recurring templates and repeated passages taken out of ``text``.

    ``dropped_lines`` lists their numbers, from 0, and replaces a column of that name. Lines end at
    a line feed, and blank ones stay. Identical texts count as one, so copies and repeated rows do
    not make their own lines recur; nor do repeats within a text. Every row is returned with its
    other columns, ids are not needed, a null text stays null, and long texts are parsed whole.
    """
    lines = _hash_lines(docs, tree)
    marked = _find_template_lines(lines, docs, tree).unionByName(
        _find_repeated_passages(lines, tree)
    )
    losses = marked.groupBy("text_key").agg(
        F.sort_array(F.collect_set("line_no")).alias("lost")
    )
    keyed = docs.select(F.struct("*").alias("row"), _text_key().alias("text_key"))
    joined = lookup_join(keyed, materialize(losses), ["text_key"], stored=True).select(
        "row",
        "lost",
        F.when(F.col("lost").isNotNull(), F.split("row.text", "\n")).alias("lines"),
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lost")
    shortened = F.array_join(
        F.transform(kept, lambda number: F.col("lines")[number]), "\n"
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.col("lost").isNull(), F.col("row.text")).otherwise(shortened),
        )
        .withField("dropped_lines", F.coalesce("lost", F.array()))
    )
    return joined.select(row.alias("row")).select("row.*")


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """What :func:`drop_template_lines` takes out: each ``template`` as text, with ``n_texts``."""

    def one_of_each(marked: DataFrame) -> DataFrame:
        first = F.min(F.struct("text_key", "line_no", "variables")).alias("example")
        return (
            marked.groupBy("template", "n_texts")
            .agg(first)
            .select("n_texts", "example.*")
        )

    lines = _hash_lines(docs, tree)
    templated = _find_template_lines(lines, docs, tree)
    passages = one_of_each(_find_repeated_passages(lines, tree))
    others = passages.join(templated, ["text_key", "line_no"], "anti")
    examples = one_of_each(templated).unionByName(others)
    line = F.col("line")

    def shown(token: Column, number: Column) -> Column:
        return F.when(F.array_contains("variables", number + 1), WILDCARD).otherwise(
            token
        )

    generalised = F.array_join(F.transform(_tokenize_line(line), shown), " ")
    template = F.when(
        F.col("variables").isNull(), _normalize_whitespace(line)
    ).otherwise(generalised)
    return _with_line_text(examples, docs).select(template.alias("template"), "n_texts")


def _text_key() -> Column:
    return F.unhex(F.md5("text"))


def _mask_numbers(line: Column) -> Column:
    """The line with its numbers masked, and with single spaces between its tokens."""
    # A line of nothing but numbers has no wording that could recur, so it is taken literally.
    has_both = line.rlike("[0-9]") & line.rlike(_TOKEN_WITHOUT_DIGIT)
    masked = F.when(
        has_both, F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)
    return _normalize_whitespace(masked)


def _normalize_whitespace(line: Column) -> Column:
    return F.trim(F.regexp_replace(line, _IRREGULAR_SPACE, " "))


def _tokenize_line(line: Column) -> Column:
    return F.split(_mask_numbers(line), " ")


def _with_line_text(places: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to distinct ``places`` the ``line`` at their ``text_key`` and ``line_no``."""
    wanted = places.groupBy("text_key").agg(
        F.collect_list(F.struct("*")).alias("places")
    )
    texts = docs.select(_text_key().alias("text_key"), "text")

    def with_line(place: Column) -> Column:
        return place.withField("line", F.col("lines")[place["line_no"]])

    return (
        lookup_join(texts, materialize(wanted), ["text_key"], "inner", stored=True)
        .select("places", F.split("text", "\n").alias("lines"))
        .select(F.inline(F.transform("places", with_line)))
        .distinct()
    )


def _find_template_lines(
    lines: DataFrame, docs: DataFrame, tree: TemplateTree
) -> DataFrame:
    """The ``text_key`` and ``line_no`` of each line whose ``template`` recurs."""
    lines = _prune_small_leaves(lines.drop("passage"), tree)
    wordings = lines.groupBy("wording", "leaf").agg(
        F.count_distinct("text_key").alias("n_texts"),
        F.min(F.struct("text_key", "line_no")).alias("example"),
    )
    spelled = _with_line_text(
        wordings.select("wording", "leaf", "n_texts", "example.*"), docs
    ).select(
        "wording", "leaf", "n_texts", _tokenize_line(F.col("line")).alias("tokens")
    )
    templates = materialize(_extract_templates(materialize(spelled), tree))
    places = lines.select("text_key", "line_no", "wording")
    matched = materialize(
        lookup_join(places, templates, ["wording"], "inner", stored=True)
    )
    return _filter_recurring(matched, tree.min_texts)


def _find_repeated_passages(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """The passages that recur word for word, each as a ``template`` with null ``variables``."""
    no_variables = F.lit(None).cast("array<int>").alias("variables")
    passages = lines.filter(F.col("passage").isNotNull()).select(
        "text_key",
        "line_no",
        "wording",
        F.col("passage").alias("template"),
        no_variables,
    )
    return _filter_recurring(passages, tree.min_passage_texts)


def _filter_recurring(matched: DataFrame, min_texts: int) -> DataFrame:
    """The stored lines whose ``template`` enough different texts have, with their ``n_texts``."""
    spread = matched.groupBy("template").agg(
        F.count_distinct("text_key").alias("n_texts")
    )
    recurring = materialize(spread.filter(F.col("n_texts") >= min_texts))
    return lookup_join(matched, recurring, ["template"], "inner", stored=True)


def _hash_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Each non-blank line's ``leaf``, masked ``wording`` and, if it is one, literal ``passage``."""
    line, masked = F.col("line"), F.col("masked")
    # With single spaces between them, tokens can be counted without being split off.
    n_tokens = (
        F.octet_length(masked) - F.octet_length(F.replace(masked, F.lit(" "))) + 1
    )
    leaf = F.xxhash64("n_tokens", F.substring_index(masked, " ", tree.leading_tokens))
    literal = F.when(masked.contains(WILDCARD), _normalize_whitespace(line)).otherwise(
        masked
    )
    passage = F.when(F.col("n_tokens") > tree.passage_tokens, F.xxhash64(literal))
    hashes = (
        leaf.alias("leaf"),
        F.xxhash64(masked).alias("wording"),
        passage.alias("passage"),
    )
    return materialize(
        docs.select(_text_key().alias("text_key"), "text")
        .select(
            "text_key",
            F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(line.rlike(r"\S"))
        .withColumn("masked", _mask_numbers(line))
        .withColumn("n_tokens", n_tokens)
        .select("text_key", "line_no", *hashes)
    )


def _prune_small_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """The lines, without those whose leaf has too few lines for any template to recur."""
    busy = (
        lines.groupBy("leaf")
        .count()
        .filter(F.col("count") >= tree.min_texts)
        .select("leaf")
    )
    return materialize(
        lookup_join(lines, materialize(busy), ["leaf"], "semi", stored=True)
    )


def _extract_templates(wordings: DataFrame, tree: TemplateTree) -> DataFrame:
    """The ``template`` of each wording that has one, and the positions of its ``variables``."""
    # Position 0 is the same in every line, so its support is that of the whole leaf.
    fields = (
        wordings.withColumn("n_tokens", F.size("tokens"))
        .select(
            "*", F.posexplode(F.array_prepend("tokens", "")).alias("position", "token")
        )
        .withColumn("field", F.xxhash64("leaf", "position", "token"))
    )
    votes = fields.groupBy("field").agg(F.sum("n_texts").alias("support"))
    # With less support, a field is neither in a recurring template nor in most of a busy leaf.
    supported = materialize(votes.filter(2 * F.col("support") > tree.min_texts))
    ballots = fields.select("wording", "n_tokens", "position", "field")
    n_constants = F.ceil(F.round(F.col("n_tokens") * tree.similarity, 9)).cast("int")
    by_support = F.sort_array(
        F.collect_list(F.struct("support", "position", "field")), asc=False
    )
    ranked = (
        lookup_join(ballots, supported, ["field"], "inner", stored=True)
        .groupBy("wording", "n_tokens")
        .agg(by_support.alias("ranked"))
        .filter(F.size("ranked") > n_constants)
    )
    weakest = F.col("ranked")[n_constants]["support"]
    whole_leaf = F.col("ranked")[0]
    constants = F.filter("ranked", lambda field: field["support"] >= weakest)
    template = F.when(
        2 * weakest > whole_leaf["support"], whole_leaf["field"]
    ).otherwise(F.xxhash64(constants["field"]))
    variables = F.array_except(F.sequence(F.lit(1), "n_tokens"), constants["position"])
    return ranked.select(
        "wording", template.alias("template"), variables.alias("variables")
    )
