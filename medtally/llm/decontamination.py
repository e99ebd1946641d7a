"""Find benchmark items in a corpus, also where their numbers, names and units were exchanged.

Texts become *templates*: tokens in lower case, with a typed placeholder for each number, name and unit. Windows
of a few tokens are hashed, once as written and once as templates, and joined with those of the benchmark.
Windows at the same offset from their item form an alignment. Its exchanged windows count only if its slots are
filled consistently, so that whoever was Tom throughout the item is one other person throughout the document.

Everything here is built-in expressions. Only windows that the benchmark has are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from medtally.llm.frames import (
    Workspace,
    checkpoint_result,
    row_key,
    left_join_by_key,
    anti_join_by_key,
)

# A word, a number with its separators, or a sign that stands for a unit.
TOKEN = r"[a-z\p{L}\p{M}]+|\p{N}+(?:[.,/]\p{N}+){0,6}|[%°\p{Sc}]"

# Words and signs that become the placeholder for a unit. Those of the second list may end in s.
UNIT_SIGNS = (
    "$ € £ ¥ % ° mm cm km ft mg kg lb lbs oz ml mph kph kwh usd eur gbp yen pence percent inch inches foot feet"
).split()
UNIT_NOUNS = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare "
    "milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon "
    "second minute hour day week month year dollar euro cent rupee peso degree watt volt joule calorie"
).split()

# Words that become the placeholder for a number.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
).split()

# Words that change along with a name. They share a placeholder, but are no slots.
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

_NUMBER, _NAME, _UNIT, _PRONOUN = 1, 2, 3, 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    shortest_item: int = 5,
    broadcast_windows: int = 4_000_000,
) -> DataFrame:
    """One row for each document and each item of ``benchmark`` (``item_id``, ``text``) that it gives away.

    That takes matching windows over ``min_tokens`` of the item's tokens, or over ``min_coverage`` of them. An item
    shorter than ``window`` is one window; below ``shortest_item`` tokens it cannot be told from ordinary text, and
    like null and empty texts matches nothing. Rows that are equal in id and text count once. Returns ``key``,
    ``doc_id``, ``item_id``, ``covered_tokens``, ``coverage`` and whether any slot was ``exchanged``.

    Up to ``broadcast_windows`` hashes are broadcast, to drop the other windows before the join. A larger benchmark
    gives the same rows by shuffling all windows.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = workspace.save(_build_benchmark_index(benchmark, window, shortest_item))
        sizes = dict(index.groupBy("width").count().collect())
        windows = _hash_windows(
            _hash_tokens(docs, row_key()), explode(lit(sorted(sizes) or [window]))
        )
        if sum(sizes.values()) <= broadcast_windows:
            windows = windows.join(
                broadcast(index.select("window")), "window", "left_semi"
            )
        windows = windows.select(
            "key", "position", "window", _slice_window("written").alias("filling")
        )
        covered = _count_covered_tokens(
            _aggregate_alignments(windows.join(index, "window"))
        )
        return checkpoint_result(
            covered.filter(
                (col("covered_tokens") >= min_tokens)
                | (col("coverage") >= min_coverage)
            )
        )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add from ``find_leaks`` whether a row is ``contaminated``, its ``item_ids`` and their highest ``coverage``."""
    by_document = leaks.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )
    return left_join_by_key(docs, by_document, row_key()).withColumns(
        {
            "contaminated": isnotnull("coverage"),
            "item_ids": coalesce("item_ids", array()),
            "coverage": coalesce("coverage", lit(0.0)),
        }
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows in which ``find_leaks`` found nothing."""
    return anti_join_by_key(docs, leaks.select("key").distinct(), row_key())


def _hash_tokens(texts: DataFrame, key: Column) -> DataFrame:
    """Each text's tokens as hashes: as ``written``, but for case, and as a ``template``."""

    def among(token: Column, words: list[str]) -> Column:
        return token.isin([xxhash64(lit(word)) for word in words])

    units = [*UNIT_SIGNS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]

    def placeholder(word: Column, token: Column) -> Column:
        listed = (
            when(among(token, units), _UNIT)
            .when(among(token, NUMBER_WORDS), _NUMBER)
            .otherwise(_PRONOUN)
        )
        return (
            when(among(token, [*units, *NUMBER_WORDS, *PRONOUNS]), listed)
            .when(F.ascii(word).between(ord("a"), ord("z")), token)
            .when(word.rlike(r"^\p{Lu}.*\p{Ll}"), _NAME)
            .when(word.rlike(r"^\p{N}"), _NUMBER)
            .otherwise(token)
        )

    words = texts.select(
        key.alias("key"), regexp_extract_all("text", lit(TOKEN), 0).alias("words")
    )
    hashed = words.withColumn(
        "written", transform("words", lambda word: xxhash64(lower(word)))
    )
    return hashed.select(
        "key", "written", zip_with("words", "written", placeholder).alias("template")
    )


def _hash_windows(tokens: DataFrame, width: Column) -> DataFrame:
    """Two rows for each ``position``: the hash of the ``window`` there as written, and ``as_template``."""
    # An outer generator keeps Catalyst from adding a filter that would tokenise each text a second time.
    placed = tokens.select(
        "*", posexplode_outer("written").alias("position", "token")
    ).withColumn("width", width)
    whole = placed.filter(col("position") + col("width") <= size("written"))
    both = whole.withColumn("as_template", explode(lit([False, True])))
    tokens_of_window = when(col("as_template"), _slice_window("template")).otherwise(
        _slice_window("written")
    )
    return both.withColumn("window", xxhash64("as_template", tokens_of_window))


def _slice_window(tokens: str) -> Column:
    return F.slice(tokens, col("position") + 1, col("width"))


def _build_benchmark_index(
    benchmark: DataFrame, window: int, shortest_item: int
) -> DataFrame:
    """The benchmark's windows. A template needs a placeholder to differ, and mostly words to mean anything."""
    items = _hash_tokens(
        benchmark.select("item_id", "text").distinct(), row_key("item_id")
    )
    windows = _hash_windows(
        items.filter(size("written") >= shortest_item),
        least(size("written"), lit(window)),
    )
    placeholders = size(
        F.filter(
            _slice_window("template"), lambda token: token.between(_NUMBER, _PRONOUN)
        )
    )
    return windows.filter(
        ~col("as_template") | placeholders.between(1, col("width") * 5 / 8)
    ).select(
        "window",
        "width",
        "as_template",
        col("key").alias("item"),
        col("position").alias("item_position"),
        size("written").alias("item_tokens"),
        _slice_window("template").alias("kind"),
        _slice_window("written").alias("original"),
    )


def _aggregate_alignments(hits: DataFrame) -> DataFrame:
    """For each offset between a document and an item: the windows that match there, and how slots are filled."""
    is_exchanged = col("original") != col("filling")
    slots = F.filter(
        arrays_zip("kind", "original", "filling"),
        lambda slot: slot.kind.isin(_NUMBER, _NAME, _UNIT),
    )
    offset = (col("position") - col("item_position")).alias("offset")
    return hits.groupBy("key", "item", "item_tokens", "width", offset).agg(
        collect_set(when(~is_exchanged, col("item_position"))).alias("verbatim"),
        collect_set(when(is_exchanged, col("item_position"))).alias("exchanged"),
        array_distinct(flatten(collect_set(slots))).alias("slots"),
    )


def _is_consistent(slots: Column) -> Column:
    """Whether names are exchanged one to one, and at most a quarter of the quantities contradict another.

    Two quantities of an item can be equal by chance, so they get some slack.
    """
    names = F.filter(slots, lambda slot: slot.kind == _NAME)
    quantities = F.filter(slots, lambda slot: slot.kind != _NAME)

    def different(values: Column) -> Column:
        return size(array_distinct(values))

    one_to_one = (different(names.original) == size(names)) & (
        different(names.filling) == size(names)
    )
    return one_to_one & (
        size(quantities) - different(quantities.original) <= ceil(size(quantities) / 4)
    )


def _count_covered_tokens(alignments: DataFrame) -> DataFrame:
    """How many of an item's tokens lie in a window that counts, at any offset in the document."""
    exchanged = when(_is_consistent(col("slots")), col("exchanged")).otherwise(array())
    counted = alignments.withColumn("exchanged", exchanged)
    tokens = transform(
        concat("verbatim", "exchanged"),
        lambda start: sequence(start, start + col("width") - 1),
    )
    by_item = counted.groupBy("key", "item", "item_tokens").agg(
        size(
            array_distinct(flatten(collect_set(array_distinct(flatten(tokens)))))
        ).alias("covered_tokens"),
        bool_or(size("exchanged") > 0).alias("exchanged"),
    )
    return by_item.selectExpr(
        "key",
        "key.id AS doc_id",
        "item.id AS item_id",
        "covered_tokens",
        "covered_tokens / item_tokens AS coverage",
        "exchanged",
    )
