"""Detect benchmark items in a corpus, even with changed numbers, names or units, using only Spark SQL functions.

Each text is tokenized into lower-case words and numbers, and into a template that replaces numbers, names and units
with typed placeholders. Sliding windows over both representations are hash-joined with the benchmark's windows.
Matches with the same offset between document and item form a passage, which counts only if its slots are filled
consistently: a value repeated in the item must be repeated in the passage, and distinct names must stay distinct.
So "Ann has 3 kg" matches "Joe has 12 lb", but a text that only shares an item's sentence structure does not match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    select_with_doc_key,
    select_keyed_texts,
    sanitize_text,
    exclude_documents,
)
from tallyworks.llm.sieve import bloom_prefilter
from tallyworks.llm.staging import stage

TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"
CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"
PLACEHOLDERS = NUMBER, NAME, PRONOUN, UNIT = "<number>", "<name>", "<pronoun>", "<unit>"

# Numbers that are usually spelled out.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()
# Units of length, mass, volume, time, currency, etc. A single letter counts as a unit only after a number.
UNITS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen peso pesos rupee rupees usd eur gbp
    percent degree degrees mph kph watt watts kw volt volts joule joules kb mb gb tb""".split()
# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he him his himself she her hers herself".split()
# Words that often start a sentence and are not treated as names when capitalised.
SENTENCE_STARTERS = """a after an and are as at before but by calculate can compute did do does each every find for from given
    how if in is it its let no not of on since so suppose that the their then there these they this
    to was we were what when where which while who why with you""".split()

ITEM_COLUMNS = ("item_id", "item_hash", "item_tokens")


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds: a document must contain ``min_tokens`` of an item's tokens, or ``min_share`` of a shorter item's.

    An item shorter than ``window`` forms a single window. A window needs ``min_fixed`` non-placeholder tokens, so
    items shorter than that never match. A passage may have up to ``max_conflicts`` inconsistently filled slots.
    """

    window: int = 8
    min_fixed: int = 4
    min_tokens: int = 13
    min_share: float = 0.8
    max_conflicts: int = 0


def with_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two arrays of equal length: its lower-case ``words`` and its ``template``."""
    tokens, words = col("tokens"), col("words")

    def is_number(word: Column) -> Column:
        return (word < "A") | word.isin(NUMBER_WORDS)

    def to_template_token(word: Column, index: Column) -> Column:
        token = get(tokens, index)
        return (
            when(is_number(word), NUMBER)
            .when(
                word.isin(UNITS)
                & ((length(word) > 1) | is_number(get(words, index - 1))),
                UNIT,
            )
            .when(word.isin(PRONOUNS), PRONOUN)
            .when(
                (token != word)
                & ~word.isin(SENTENCE_STARTERS)
                & token.rlike(CAPITALISED_PATTERN),
                NAME,
            )
            .otherwise(word)
        )

    tokenized = texts.withColumn(
        "tokens", regexp_extract_all("text", lit(TOKEN_PATTERN), 0)
    )
    lowercased = tokenized.withColumn(
        "words", transform(tokens, lambda token: lower(token))
    )
    return lowercased.withColumn("template", transform(words, to_template_token)).drop(
        "text", "tokens"
    )


def _explode_window_hashes(templated_texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode to one row per position, width and representation. The ``window`` hash is null past the end of the text."""
    position = col("place")
    n_tokens = size("words")
    hashes = [
        when(
            position + width <= n_tokens,
            xxhash64(*[get(column, position + offset) for offset in range(width)]),
        )
        for width in widths
        for column in ("words", "template")
    ]
    positions = when(n_tokens >= min(widths), sequence(lit(0), n_tokens - min(widths)))
    exploded = templated_texts.withColumn("place", explode(positions))
    hashed = exploded.select("*", posexplode(array(*hashes)).alias("variant", "window"))
    variant = col("variant")
    return hashed.withColumns(
        {
            "width": get(lit(widths), shiftright(variant, 1)),
            "templated": variant % 2 == 1,
        }
    )


def _build_benchmark_windows(
    items: DataFrame, widths: list[int], settings: MatchSettings
) -> DataFrame:
    """Return the benchmark windows with their ``slots``: each placeholder's offset, type and original value."""
    slice_start = col("place") + 1
    width = col("width")

    def build_slot(kind: Column, offset: Column) -> Column:
        return struct(
            offset.alias("step"),
            kind.alias("kind"),
            get("words", col("place") + offset).alias("was"),
        )

    slots = F.filter(
        transform(F.slice("template", slice_start, width), build_slot),
        lambda slot: col("templated") & slot.kind.isin(*PLACEHOLDERS),
    )
    windows = _explode_window_hashes(items, widths).filter(col("window").isNotNull())
    windows = windows.filter(
        width == least("item_tokens", lit(settings.window))
    ).withColumn("slots", slots)
    is_informative = (width - size("slots") >= settings.min_fixed) & (
        ~col("templated") | (size("slots") > 0)
    )
    return windows.filter(is_informative).select(
        "window", *ITEM_COLUMNS, col("place").alias("item_place"), "slots"
    )


def _count_slot_conflicts(substitutions: Column) -> Column:
    """Count conflicts among distinct (kind, was, now) structs: extra replacements of a value, plus merged names."""
    substitutions = F.filter(substitutions, lambda sub: sub.kind != PRONOUN)
    name_substitutions = F.filter(substitutions, lambda sub: sub.kind == NAME)
    original_values = array_distinct(
        transform(substitutions, lambda sub: concat(sub.kind, sub.was))
    )
    return (
        size(substitutions)
        - size(original_values)
        + size(name_substitutions)
        - size(array_distinct(name_substitutions.now))
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it contains.

    The columns are the document key, ``item_id``, ``item_tokens``, ``matched_tokens``, ``first_token`` (where the
    match starts in the document) and ``changed_slots`` (0 for a verbatim copy). Group size is bounded by item length.
    """
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    items = with_templates(items.withColumn("item_hash", xxhash64("text")))
    items = stage(items.withColumn("item_tokens", size("words")))
    short_items = items.filter(
        col("item_tokens").between(settings.min_fixed, settings.window - 1)
    )
    widths = sorted(
        [
            settings.window,
            *(
                row.item_tokens
                for row in short_items.select("item_tokens").distinct().collect()
            ),
        ]
    )
    benchmark_windows = stage(_build_benchmark_windows(items, widths, settings))

    window_words = F.slice("words", col("place") + 1, col("width")).alias("found")
    doc_windows = _explode_window_hashes(
        with_templates(select_keyed_texts(docs)), widths
    )
    doc_windows = bloom_prefilter(doc_windows, benchmark_windows, "window").select(
        *DOC_KEY_COLUMNS, "window", "place", window_words
    )
    alignment_offset = (col("place") - col("item_place")).alias("shift")
    covered_positions = sequence("item_place", col("item_place") + size("found") - 1)
    substitutions = transform(
        "slots",
        lambda slot: slot.withField("now", get("found", slot.step)).dropFields("step"),
    )
    passages = (
        doc_windows.join(benchmark_windows, "window")
        .groupBy(*DOC_KEY_COLUMNS, *ITEM_COLUMNS, alignment_offset)
        .agg(
            _collect_array_union(covered_positions).alias("covered"),
            _collect_array_union(when(size("slots") == 0, covered_positions)).alias(
                "copied"
            ),
            _collect_array_union(substitutions).alias("fills"),
            F.min("place").alias("first_token"),
        )
    )
    # Verbatim matches still count when the passage as a whole is inconsistent.
    is_consistent = _count_slot_conflicts(col("fills")) <= settings.max_conflicts
    n_changed_slots = size(F.filter("fills", lambda sub: sub.was != sub.now))
    matches = passages.groupBy(*DOC_KEY_COLUMNS, *ITEM_COLUMNS).agg(
        size(
            _collect_array_union(
                when(is_consistent, col("covered")).otherwise(col("copied"))
            )
        ).alias("matched_tokens"),
        F.min("first_token").alias("first_token"),
        F.max(when(is_consistent, n_changed_slots).otherwise(0)).alias("changed_slots"),
    )
    required_tokens = least(
        lit(settings.min_tokens), col("item_tokens") * settings.min_share
    )
    return matches.filter(col("matched_tokens") >= required_tokens).drop("item_hash")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids``, ``matched_tokens`` and ``changed_slots`` for each row.

    Null or empty texts and items never match, and an empty benchmark flags nothing. Duplicate rows get the same
    result, and duplicate items count once. An item with a null id still flags documents but is omitted from
    ``item_ids``.
    """
    count_columns = ["matched_tokens", "changed_slots"]
    aggregations = [
        sort_array(collect_set("item_id")).alias("item_ids"),
        *(F.sum(name).alias(name) for name in count_columns),
    ]
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(*aggregations)
    )
    report = join_on_doc_key(select_with_doc_key(docs), matches_by_doc).fillna(
        0, count_columns
    )
    is_contaminated = col("item_ids").isNotNull()
    item_ids = coalesce("item_ids", array())
    return report.select(
        "doc_id",
        is_contaminated.alias("contaminated"),
        item_ids.alias("item_ids"),
        *count_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows that contain no benchmark item."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, settings))
