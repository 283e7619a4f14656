"""Match gazetteer entries (well-known names) in text, resolve aliases and find unlisted entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions.arrays import bind, boundary_offsets, scan
from newsvane.functions.text import flatten_newlines
from newsvane.session import materialize

_ALPHANUMERIC = r"\p{L}\p{Nd}"
_FIRST_TOKEN = rf"(?s)\A(?:[{_ALPHANUMERIC}]++|.[{_ALPHANUMERIC}]*+)"

# Java's lookbehind only steps by whole code points if the pattern contains one above U+FFFF, so the
# character class includes one such letter.
_NOT_INSIDE_WORD = f"(?<![{_ALPHANUMERIC}\N{MATHEMATICAL BOLD CAPITAL A}])"


def find_gazetteer_matches(
    articles: DataFrame, gazetteer: DataFrame, key: str
) -> DataFrame:
    """Find the leftmost-longest, non-overlapping gazetteer matches in each ``body``.

    ``key`` identifies an article. An entry applies if its ``lang`` is null or equals the article's,
    and a match must not be adjacent to a letter or digit. The gazetteer is joined, so it can be of
    any size: first on the leading token to get candidate lengths, then on the exact text. Skewed
    names are left to adaptive query execution, since counting them for salting would rescan the text.
    """
    entries = gazetteer.select(
        "entity", "entry_id", "kind", F.col("lang").alias("entry_lang")
    )
    candidate_lengths = entries.select(
        _first_token("entity").alias("first_token"), F.length("entity").alias("length")
    ).distinct()
    next_char = F.substr("ahead", F.col("length") + 1, F.lit(1))
    occurrences = (
        _find_candidate_offsets(articles.select(key, "lang", "body"), gazetteer)
        .withColumn("first_token", _first_token("ahead"))
        .join(candidate_lengths, "first_token")
        .where(
            (F.length("ahead") >= F.col("length"))
            & ~next_char.rlike(f"[{_ALPHANUMERIC}]")
        )
        .withColumn("entity", F.left("ahead", F.col("length")))
        .join(entries, "entity")
        .where(F.col("entry_lang").isNull() | (F.col("entry_lang") == F.col("lang")))
    )
    sortable_occurrence = F.struct(
        "start_offset",
        (-F.col("length")).alias("shortness"),
        "entry_id",
        "entity",
        "kind",
    )
    return (
        occurrences.groupBy(key)
        .agg(F.sort_array(F.collect_list(sortable_occurrence)).alias("occurrences"))
        .select(key, F.inline(_drop_overlaps(F.col("occurrences"))))
        .select(key, "start_offset", "entity", "entry_id", "kind")
    )


def _first_token(column: str) -> Column:
    return F.regexp_extract(column, _FIRST_TOKEN, 0)


def _find_candidate_offsets(articles: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each ``start_offset`` where a name could begin, with enough text in ``ahead`` to check for a match."""
    # Treat all initials beyond Latin-1 as one range, which bounds this set and keeps the regex cheap.
    initials, max_length = gazetteer.agg(
        F.collect_set(F.least(F.ascii("entity"), F.lit(0x100))),
        F.max(F.length("entity")),
    ).first()
    char_class = "".join(rf"\x{{{code_point:x}}}" for code_point in sorted(initials))
    if 0x100 in initials:
        char_class += r"-\x{10ffff}&&\P{Cs}"
    start_pattern = f"{_NOT_INSIDE_WORD}(?=[{char_class}])" if initials else "(?!)"

    def extract_candidates(body: Column) -> Column:
        lookaheads = F.regexp_extract_all(
            body, F.lit(f"(?s){start_pattern}(?=(.{{1,{(max_length or 0) + 1}}}))"), 1
        )
        # Prepend a space so that the first segment is always the text before the first candidate.
        segments = F.split(F.concat(F.lit(" "), body), start_pattern)
        offsets = F.transform(boundary_offsets(segments), lambda offset: offset - 1)
        return F.arrays_zip(lookaheads, F.filter(offsets, lambda offset: offset >= 0))

    candidates = F.inline(bind(flatten_newlines("body"), extract_candidates)).alias(
        "ahead", "start_offset"
    )
    return (
        articles.select("*", candidates).drop("body").where(F.col("ahead").isNotNull())
    )


def _drop_overlaps(occurrences: Column) -> Column:
    """Scan the sorted occurrences, greedily keeping each one that does not overlap the last one kept."""

    def update_last_end(last_end: Column, occurrence: Column) -> Column:
        end_offset = occurrence.start_offset + F.length(occurrence.entity)
        return F.when(occurrence.start_offset >= last_end, end_offset).otherwise(
            last_end
        )

    return bind(
        scan(occurrences, F.lit(0), update_last_end),
        lambda last_ends: F.filter(
            occurrences,
            lambda occurrence, index: occurrence.start_offset >= last_ends[index],
        ),
    )


def resolve_canonical_names(gazetteer: DataFrame) -> DataFrame:
    """Resolve each gazetteer ``entity`` to the canonical ``name`` at the end of its redirect chain.

    For duplicate names, the lowest entry id is used. Entities whose chain leads into a cycle are
    omitted. Pointer jumping resolves a chain of n redirects in about log2(n) iterations.
    """
    paths = gazetteer.select("entry_id", F.col("entity").alias("name"), "redirect_to")
    unresolved_count = None
    while True:
        targets = paths.toDF("redirect_to", "next_name", "next_redirect")
        paths = materialize(
            paths.where(F.col("redirect_to").isNotNull())
            .join(targets, "redirect_to", "left")
            .select(
                "entry_id",
                F.coalesce("next_name", "name").alias("name"),
                F.col("next_redirect").alias("redirect_to"),
            )
            .unionByName(paths.where(F.col("redirect_to").isNull()))
        )
        previous_count = unresolved_count
        unresolved_count = paths.where(F.col("redirect_to").isNotNull()).count()
        # Each iteration resolves at least one remaining acyclic chain, so no progress means only cycles are left.
        if unresolved_count in (0, previous_count):
            break
    first_entries = gazetteer.groupBy("entity").agg(F.min("entry_id").alias("entry_id"))
    resolved = paths.where(F.col("redirect_to").isNull())
    return first_entries.join(resolved, "entry_id").select("entity", "name")


def unlisted_entities(
    mentions: DataFrame, gazetteer: DataFrame, min_articles: int = 3
) -> DataFrame:
    """Return the entities in at least ``min_articles`` articles that match no gazetteer entry, ignoring case."""
    listed_names = gazetteer.select(F.lower("entity").alias("listed"))
    return (
        mentions.join(listed_names, F.lower("entity") == F.col("listed"), "left_anti")
        .groupingSets(
            [["entity", "url"], ["entity", "region"]], "entity", "url", "region"
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .groupBy("entity")
        .agg(
            F.count("url").alias("articles"),
            F.count("region").alias("regions"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.min("url").alias("example_url"),
        )
        .where(F.col("articles") >= min_articles)
    )
