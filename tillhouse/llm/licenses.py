"""Tell each file's licence: from its own notice, or else from the nearest licence file above it.

Notices and licence files are matched to templates by the cosine of sparse TF-IDF vectors, so names, years, comment
marks and line breaks do not matter. Built-in functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.license_templates import standard_templates
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.runtime.scratch import materialize

# SPDX's word for a licence that is there but was not recognised.
UNRECOGNISED = "NOASSERTION"
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|rights reserved|public domain|permission|redistribution|released under|cc[ -]by|cc0"

_LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"
# A block comment, or consecutive lines that start with a comment mark. An unclosed comment runs to the end.
_COMMENT = (
    r'(?ms)^[ \t]*+(?:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|""".*?(?:"""|\z))'
    r"|(?:^[ \t]*+(?:[#;%*]|//|--)[^\n]*+\n?)++"
)
# A word, or a number with its decimals, since versions tell licences apart.
_WORD = r"\d++(?:\.\d++)*+|[\p{L}\p{N}]++"
_PARAGRAPH_BREAK = r"\n[ \t\r]*+\n"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    *,
    min_similarity: float = 0.6,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """The licence of every file (``doc_id``, ``path``, ``text``), by ``templates`` (``license``, ``text``).

    Returns ``doc_id``, ``path``, ``license``, ``similarity`` (the cosine), ``origin`` and ``license_path`` (the file
    that states the licence). The origin is ``header``, ``license_file`` or ``inherited``; without a licence all four
    are null. A header is any comment, paragraph, line or sentence in which the pattern ``cues`` occurs, wherever it
    stands, or a run of lines and sentences from there on, up to the length of the longest template. Of a file's
    matches from ``min_similarity``, the one that shares most with its template names the licence, and that licence's
    closest match gives the similarity. A licence file that matches none is ``NOASSERTION``, and hides the licences
    further up.

    Ties go to the first licence, and then path, in alphabetical order. Null and empty texts have no notice, and long
    ones are searched whole. A file without a path inherits nothing. Repeated rows and null ids are each returned.
    Other columns are ignored, and an empty table gives an empty result.
    """
    is_license_file = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    longest = max(
        templates.agg(F.max(F.size(_tokenize(F.col("text"))))).first()[0] or 0, 1
    )
    passages = _extract_candidate_passages(
        F.col("text").cast("string"), is_license_file, cues, longest
    )
    scanned = files.select(
        "doc_id",
        "path",
        is_license_file.alias("is_license_file"),
        passages.alias("passages"),
    )
    scanned = materialize(scanned.withColumn("file", F.monotonically_increasing_id()))

    best = _find_best_match_per_file(scanned, templates, min_similarity)
    matched = lookup_join(
        scanned.drop("passages"), best, ["file"], "left", spread_by="file"
    )
    stated = F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED))
    own = materialize(
        matched.withColumns(
            {"license": stated, "directory": _directory_segments(F.col("path"))}
        )
    )

    silent = own.filter("license IS NULL").select("doc_id", "path", "file", "directory")
    nearest = _find_inherited_licenses(silent, own.filter("is_license_file"))
    inherited = lookup_join(silent, nearest, ["directory"], "left", spread_by="file")
    result = ["doc_id", "path", "license", "similarity"]
    return (
        own.filter("license IS NOT NULL")
        .selectExpr(
            *result,
            "if(is_license_file, 'license_file', 'header') AS origin",
            "path AS license_path",
        )
        .union(
            inherited.selectExpr(
                *result, "if(license IS NULL, NULL, 'inherited')", "license_path"
            )
        )
    )


def compute_template_similarities(
    passages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compare passages (``passage``, ``text``) with the templates that they share a term with, by a join on terms.

    Terms are words and pairs of words. One that occurs n times in a text, and in d of the N templates, weighs
    ``(1 + ln n) * (1 + ln((1 + N) / (1 + d)))``. A term of no template has 1 for the second factor, as it is mostly a
    name or a year. Returns ``passage``, ``license``, the dot ``product`` and the cosine ``similarity``.
    """
    whole = passages.withColumn("text", _replace_newlines(F.col("text")))
    return compute_prefix_similarities(whole, templates).drop("line")


def compute_prefix_similarities(
    passages: DataFrame, templates: DataFrame, min_similarity: float = 0.0
) -> DataFrame:
    """Like ``template_similarities``, from ``min_similarity``, for each passage up to each ``line`` that has a word.

    Products and lengths are running sums over the lines, so all these runs together read a passage once.
    """
    distinct = (
        templates.select("license", _replace_newlines(F.col("text")).alias("text"))
        .dropna()
        .distinct()
    )
    known = materialize(
        distinct.withColumn("template", F.monotonically_increasing_id())
    )
    counted = materialize(_extract_term_occurrences(known, "template"))
    size = known.count()
    holders = counted.filter("nth = 1").groupBy("term")
    rarity = materialize(
        holders.agg((1 + F.ln((1 + size) / (1 + F.count("*")))).alias("rarity"))
    )
    template_terms = _compute_weight_increments(counted, rarity, "template")
    passage_terms = _compute_weight_increments(
        _extract_term_occurrences(passages, "passage"), rarity, "passage"
    )
    weights = template_terms.selectExpr("template", "term", "weight AS other")
    lengths = template_terms.groupBy("template").agg(
        F.sqrt(F.sum("square")).alias("template_length")
    )

    # By the Cauchy-Schwarz inequality, no run's cosine exceeds the share of the template's vector that its passage has.
    postings = weights.groupBy("term").agg(
        F.collect_list(F.struct("template", "other")).alias("postings")
    )
    shared = lookup_join(
        passage_terms.filter("is_new"), postings, ["term"], spread_by="passage"
    )
    pairs = shared.select("passage", F.inline("postings")).groupBy(
        "passage", "template"
    )
    covered = pairs.agg(F.expr("sqrt(sum(other * other))").alias("covered"))
    named = lookup_join(
        covered,
        lengths.join(known.drop("text"), "template"),
        ["template"],
        spread_by="passage",
    )
    possible = named.filter(
        F.col("covered") / F.col("template_length") >= min_similarity - 1e-9
    )

    terms = lookup_join(
        possible.join(passage_terms, "passage"),
        weights,
        ["template", "term"],
        "left",
        spread_by="passage",
    )
    lines = terms.groupBy(
        "passage", "template", "license", "template_length", "line"
    ).agg(
        F.expr("sum(weight * coalesce(other, 0))").alias("product"),
        F.sum("square").alias("square"),
    )
    so_far = Window.partitionBy("passage", "template").orderBy("line")
    runs = lines.withColumns(
        {name: F.sum(name).over(so_far) for name in ("product", "square")}
    )
    # Rounding keeps the order of addition from breaking ties.
    cosine = "round(product / sqrt(square) / template_length, 9) AS similarity"
    compared = runs.selectExpr(
        "passage", "line", "license", "round(product, 9) AS product", cosine
    )
    return compared.filter(
        (F.col("product") > 0) & (F.col("similarity") >= min_similarity)
    )


def _replace_newlines(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(" "))


def _has_keyword(text: Column, cues: str) -> Column:
    """A cue also counts if a line break falls between its words."""
    return text.rlike(cues) | F.regexp_replace(text, r"\s\s++|\n", " ").rlike(cues)


def _extract_candidate_passages(
    text: Column, is_license_file: Column, cues: str, longest: int
) -> Column:
    """What could be a notice: a licence file and its paragraphs, any comment, paragraph, line or sentence with a cue,
    and the ``_stretches``. A passage has a line break wherever a notice could end early.
    """

    def legal(parts: Column) -> Column:
        return F.filter(parts, lambda part: _has_keyword(part, cues))

    lines = legal(F.split(text, "\n"))
    comments = legal(F.regexp_extract_all(text, F.lit(_COMMENT), 0))
    lines = F.concat(
        lines,
        legal(
            F.flatten(F.transform(lines, lambda line: F.split(line, r"(?<=[.!?]) ")))
        ),
    )
    paragraphs = F.split(text, _PARAGRAPH_BREAK)
    of_license_file = F.concat(F.array(text), paragraphs, lines)
    whole = F.when(is_license_file, of_license_file).otherwise(
        F.concat(comments, legal(paragraphs), lines)
    )
    passages = F.concat(
        F.transform(whole, _replace_newlines),
        _extract_keyword_windows(text, cues, longest),
    )
    return F.when(is_license_file | _has_keyword(text, cues), passages)


def _extract_keyword_windows(text: Column, cues: str, words: int) -> Column:
    """So many words from the start of each paragraph, sentence or line with a cue. Every sentence starts a line."""

    def divided(parts: Column, separator: str) -> Column:
        def pieces(part: Column) -> Column:
            def marked(piece: Column, place: Column) -> Column:
                opens = ((place == 0) & part["opens"]) | _has_keyword(piece, cues)
                return F.struct(piece.alias("text"), opens.alias("opens"))

            return F.transform(
                F.filter(
                    F.split(part["text"], separator), lambda piece: piece.rlike(_WORD)
                ),
                marked,
            )

        return F.flatten(F.transform(parts, pieces))

    def from_openings(lines: Column) -> Column:
        def stretch(line: Column, place: Column) -> Column:
            # Every line has a word, so that as many lines as words are enough.
            following = F.array_join(F.slice(lines, place + 1, words)["text"], "\n")
            first_words = rf"^(?:[^\p{{L}}\p{{N}}]*+(?:{_WORD})){{1,{words}}}+"
            return F.when(line["opens"], F.regexp_extract(following, first_words, 0))

        return F.array_compact(F.transform(lines, stretch))

    whole = F.array(F.struct(text.alias("text"), F.lit(False).alias("opens")))
    lines = reduce(divided, [_PARAGRAPH_BREAK, r"(?<=[.!?])\s", "\n"], whole)
    # As the argument of a function, the lines are worked out once instead of once for each stretch.
    return F.array_distinct(F.flatten(F.transform(F.array(lines), from_openings)))


def _find_best_match_per_file(
    scanned: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Each distinct passage is compared once, however many files repeat it."""
    uses = scanned.select("file", F.explode(F.array_distinct("passages")).alias("text"))
    uses = uses.withColumn("digest", F.unhex(F.sha2("text", 256)))
    passages = materialize(
        uses.drop("file")
        .distinct()
        .withColumn("passage", F.monotonically_increasing_id())
    )
    close = compute_prefix_similarities(passages, templates, min_similarity)
    closest = top_n_per_group(
        close, ["passage", "line"], 1, [F.desc("similarity"), "license", "product"]
    )
    most = [F.max(name).alias(name) for name in ("product", "similarity")]
    stated = closest.groupBy("passage", "license").agg(*most)
    best = stated.groupBy("passage").agg(
        F.collect_list(F.struct("license", "product", "similarity")).alias("stated")
    )
    matches = lookup_join(
        uses.drop("text"),
        best.join(passages.drop("text"), "passage"),
        ["digest"],
        spread_by="file",
    )
    licenses = (
        matches.select("file", F.inline("stated")).groupBy("file", "license").agg(*most)
    )
    return top_n_per_group(
        licenses, ["file"], 1, [F.desc("product"), "license"]
    ).select("file", "license", "similarity")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _extract_term_occurrences(texts: DataFrame, key: str) -> DataFrame:
    """The ``nth`` occurrence of each ``term`` in each text, and the ``line`` on which it ends."""
    # With the texts dealt out by key, their far more numerous terms need no shuffle.
    lines = texts.repartition(key).select(
        key, F.transform(F.split("text", "\n"), _tokenize).alias("lines")
    )
    numbers = "flatten(transform(lines, (words, line) -> array_repeat(line, size(words)))) AS numbers"
    words = lines.selectExpr(key, "flatten(lines) AS words", numbers)
    pairs = F.expr(
        "zip_with(words, slice(words, 2, size(words)), (word, next) -> word || ' ' || next)"
    )
    placed = F.arrays_zip(
        F.concat("words", pairs), F.expr("numbers || slice(numbers, 2, size(numbers))")
    )
    terms = words.select(key, F.inline(placed).alias("term", "line")).filter(
        "term IS NOT NULL"
    )
    return terms.withColumn(
        "nth", F.row_number().over(Window.partitionBy(key, "term").orderBy("line"))
    )


def _compute_weight_increments(
    occurrences: DataFrame, rarity: DataFrame, key: str
) -> DataFrame:
    """What each line adds to a term's ``weight`` and to its ``square``, and whether the term ``is_new`` there.

    Terms of no template only add to a vector's length, so they are taken together as null.
    """
    rated = lookup_join(occurrences, rarity, ["term"], "left", spread_by=key)
    now, before = (
        F.expr(f"if({n} = 0, 0, 1 + ln({n})) * coalesce(rarity, 1)")
        for n in ("nth", "nth - 1")
    )
    gains = rated.groupBy(
        key, "line", F.when(F.col("rarity").isNotNull(), F.col("term")).alias("term")
    ).agg(
        F.sum(now - before).alias("weight"),
        F.sum(now * now - before * before).alias("square"),
        (F.min("nth") == 1).alias("is_new"),
    )
    return materialize(gains)


def _directory_segments(path: Column) -> Column:
    """The folders on the way to a file, outermost first."""
    steps = F.split(path, "/")
    return F.array_remove(F.array_remove(F.slice(steps, 1, F.size(steps) - 1), ""), ".")


def _find_inherited_licenses(files: DataFrame, license_files: DataFrame) -> DataFrame:
    """For each directory of the files, the licence of the deepest directory at or above it that has a licence file."""
    order = [F.desc_nulls_last("similarity"), "license", "path"]
    stated = top_n_per_group(license_files, ["directory"], 1, order).selectExpr(
        "directory AS ancestor",
        "struct(license, similarity, path AS license_path) AS stated",
    )
    ancestors = F.expr(
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directories = materialize(files.select("directory").dropna().distinct())
    upwards = directories.withColumn("ancestor", F.explode(ancestors))
    found = lookup_join(upwards, stated, ["ancestor"], spread_by="directory").groupBy(
        "directory"
    )
    return found.agg(F.max_by("stated", F.size("ancestor")).alias("stated")).select(
        "directory", "stated.*"
    )
