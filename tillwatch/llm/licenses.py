"""Detect each file's license by TF-IDF cosine similarity to templates, or else by inheritance.

Candidate passages are converted to sparse unigram and bigram vectors. Each distinct passage is
joined to the templates through an inverted index. A file that declares no license inherits from
the nearest directory with license files, found by joining on ancestor paths.

Inverse document frequencies are computed over the licenses, so they favor terms that distinguish
licenses, and a file's match does not depend on which other files are scanned.

A passage is pruned only if an upper bound from the index proves that no template can match it.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillwatch.functions.arrays import indices, let
from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.license_templates import standard_templates
from tillwatch.operators.lookups import Lookup, join_lookups, inner_join_lookup
from tillwatch.sources.workspace import checkpoint

MIN_SIMILARITY = 0.5
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+)?(?:\.(?:txt|md|rst))?$"
)
# A file's header comment: a block comment, or consecutive line comments and blank lines.
_HEADER = (
    r"\A\s*+(?:(?s:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3})|(?:(?:#|//|--|;|%).*+\s*+)++)"
)
# Match each comment style separately so an unclosed delimiter cannot hide other styles.
_COMMENTS = (
    r"(?s)/\*.*?(?:\*/|\z)",
    r"(?s)<!--.*?(?:-->|\z)",
    r'(?s)""".*?(?:"""|\z)',
    r"(?m)^[ \t]*+(?:(?:#|//|--|;|%).*+\s*+)++",
)
_COPYRIGHT = (
    r"(?i)(?:copyright|©)[ (c)©]*+[0-9]{4}.*?(?:\.(?=\s)|(?=all rights)|(?m:$))"
)
_PARAGRAPH_BREAK = r"\n[^\w\n]*+\n"
_SENTENCE_BREAK = r"(?<=\.)\s++(?![0-9])|\n"
_WORD = r"[0-9]++(?:\.[0-9]++)*+|[\p{L}0-9]++"
_CAPITALS = r"\p{Lu}{2}(?!\p{Ll})"

# Tolerance that keeps the pruning bounds valid when similarities are rounded.
_EPSILON = 1e-6


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the license of each file, given its ``doc_id``, ``repo``, ``path`` and ``text``.

    Returns the first three columns plus ``license``, its cosine ``similarity``, an ``inherited``
    flag and the ``license_path`` that declares it; all four are null if no license is found.
    ``templates`` has ``license`` and ``text`` columns.

    The matching passage that shares the most terms with its template determines the license, so a
    grant takes precedence over an adjacent "all rights reserved". Ties are broken by similarity,
    then by license name descending. The reported similarity is the highest among the passages that
    match the selected license. An unmatched license file gets ``NOASSERTION``, which is also
    inherited. Different licenses from license files in one directory are combined with ``AND``.

    Null text is treated as empty, a null path as a file in the root directory, and a null repo as
    its own repository. Ids do not affect the result, and duplicate rows are preserved. Texts are
    never truncated. Other columns are dropped. Empty input gives empty output.
    """
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    index, unknown_idf = _build_inverted_index(templates)
    prefilter = _Prefilter.of(index, unknown_idf, min_similarity)
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    flagged = files.select(
        "doc_id", "repo", "path", "text", is_license_file.alias("governs")
    )
    scanned = checkpoint(
        flagged.select(
            monotonically_increasing_id().alias("file_no"),
            *("doc_id", "repo", "path", "governs"),
            _directory_parts(col("path")).alias("directory"),
            _extract_passages(text_or_empty(), col("governs"), prefilter).alias(
                "passages"
            ),
        )
    )
    declared_licenses = _detect_declared_licenses(
        scanned, index, unknown_idf, min_similarity
    )
    file_licenses = join_lookups(scanned.drop("passages"), declared_licenses)
    license = coalesce("license", when(col("governs"), UNRECOGNISED))
    file_licenses = checkpoint(file_licenses.withColumn("license", license))

    declared = struct(
        "license", "similarity", lit(False).alias("inherited"), col("path")
    )
    resolved = when(col("license").isNotNull(), declared).otherwise(col("inheritance"))
    return join_lookups(
        file_licenses, _resolve_inherited_licenses(file_licenses)
    ).select(
        "doc_id",
        "repo",
        "path",
        *(
            resolved[name].alias(name)
            for name in ("license", "similarity", "inherited")
        ),
        resolved.path.alias("license_path"),
    )


def _directory_parts(path: Column) -> Column:
    """Return the directory components of a file path as an array."""
    directory = regexp_extract(coalesce(path, lit("")), "(?s)^(.*)/", 1)
    return F.filter(split(directory, "/"), lambda name: ~name.isin("", "."))


@dataclass(frozen=True)
class _Prefilter:
    """Shuffle-free filter that prunes passages with similarity below ``floor`` to every template.

    Cosine similarity is bounded by the template's norm over the shared terms, so a match must
    contain a keyword from ``cues``. It is also bounded by the dot product with ``peaks``, each
    term's maximum weight across templates.
    """

    cues: list[str]
    idf: dict[str, float]
    peaks: dict[str, float]
    unknown_idf: float
    floor: float

    @classmethod
    def of(cls, index: Lookup, unknown_idf: float, min_similarity: float) -> _Prefilter:
        # Spark map lookups are linear scans, so put the short, frequent terms first.
        entries = sorted(index.table.collect(), key=lambda entry: len(entry.term))
        threshold = max(min_similarity - _EPSILON, 0.0)
        idf = {entry.term: entry.idf for entry in entries}
        max_weights = {
            entry.term: max(p.weight for p in entry.postings) for entry in entries
        }
        return cls(
            _select_keywords(entries, threshold),
            idf,
            max_weights,
            unknown_idf,
            threshold,
        )

    def may_match(self, words: Column) -> Column:
        has_keyword = exists(words, lambda word: word.isin(self.cues))
        return when(
            has_keyword, let(_with_bigrams(words), self._reaches_floor)
        ).otherwise(False)

    def knows_all(self, words: Column) -> Column:
        vocabulary = [term for term in self.idf if " " not in term]
        return forall(words, lambda word: word.isin(vocabulary))

    def _reaches_floor(self, terms: Column) -> Column:
        """Check whether the upper bound on similarity is at least ``floor``.

        Out-of-vocabulary terms are counted once each, which can only raise the bound.
        """
        idf, max_weights = (
            from_json(lit(json.dumps(values)), "map<string, double>")
            for values in (self.idf, self.peaks)
        )

        def check_upper_bound(known_terms: Column) -> Column:
            def accumulate(acc: Column, term: Column) -> Column:
                count = size(known_terms) - size(array_remove(known_terms, term))
                return let(
                    (1 + log(count)) * idf[term],
                    lambda tfidf: array(
                        acc[0] + tfidf * max_weights[term], acc[1] + tfidf * tfidf
                    ),
                )

            def meets_threshold(acc: Column) -> Column:
                dot_product, squared_norm = acc[0], acc[1]
                return dot_product >= self.floor * sqrt(squared_norm)

            unknown_squared_norm = (
                size(array_except(terms, known_terms)) * self.unknown_idf**2
            )
            initial = array(lit(0.0), unknown_squared_norm)
            return aggregate(
                array_distinct(known_terms), initial, accumulate, meets_threshold
            )

        return let(
            F.filter(terms, lambda term: term.isin(list(self.idf))), check_upper_bound
        )


def _select_keywords(entries: list[Row], threshold: float) -> list[str]:
    """Select keywords so that each template's keyword-free terms have a norm below ``threshold``.

    All words start as keywords and are greedily dropped while this holds. Short, common words are
    tried first because they are the most likely to occur in unrelated text. The order affects only
    performance, never the final matches.
    """
    entries_by_word = defaultdict(list)
    for entry in entries:
        for word in set(entry.term.split(" ")):
            entries_by_word[word].append(entry)
    rarity = {entry.term: len(entry.term) * entry.idf for entry in entries}
    stop_words, sq_norms = set(), Counter()
    for word in sorted(entries_by_word, key=lambda word: (rarity[word], word)):
        deltas = Counter()
        for entry in entries_by_word[word]:
            if all(
                part == word or part in stop_words for part in entry.term.split(" ")
            ):
                deltas.update(
                    {posting.template: posting.weight**2 for posting in entry.postings}
                )
        if all(
            sq_norms[template] + delta < threshold**2
            for template, delta in deltas.items()
        ):
            stop_words.add(word)
            sq_norms.update(deltas)
    return sorted(entries_by_word.keys() - stop_words)


def _extract_passages(
    text: Column, is_license_file: Column, prefilter: _Prefilter
) -> Column:
    """Extract the header (or a license file's full text) and all passages that pass the prefilter.

    Candidates are comments, paragraphs, sentences and runs of consecutive sentences. A line break
    within a passage separates words just as a space does.
    """
    header = when(is_license_file, text).otherwise(regexp_extract(text, _HEADER, 0))
    comments = concat(
        *(regexp_extract_all(text, lit(pattern), 0) for pattern in _COMMENTS)
    )
    sources = concat(array(text), comments)
    paragraphs = flatten(
        transform(sources, lambda source: split(source, _PARAGRAPH_BREAK))
    )
    blocks = _strip_copyright(array_union(comments, paragraphs))
    candidates = array_union(blocks, _sentences_and_runs(text, prefilter))
    filtered = F.filter(
        candidates, lambda passage: let(_tokenize(passage), prefilter.may_match)
    )
    return array_remove(array_union(_strip_copyright(array(header)), filtered), "")


def _sentences_and_runs(text: Column, prefilter: _Prefilter) -> Column:
    """Return candidate sentences and lines, plus each consecutive run of them.

    A candidate passes the prefilter or contains only template vocabulary. Runs reassemble
    line-wrapped notices that are not delimited by blank lines or comment markers.
    """

    def mask_non_candidate(sentence: Column) -> Column:
        is_candidate = let(
            _tokenize(sentence),
            lambda x: prefilter.knows_all(x) | prefilter.may_match(x),
        )
        return when(is_candidate, sentence).otherwise("\n")

    def add_runs(sentences: Column) -> Column:
        return array_union(sentences, split(array_join(sentences, " "), r"\n\s*+"))

    return let(
        transform(_strip_copyright(split(text, _SENTENCE_BREAK)), mask_non_candidate),
        add_runs,
    )


def _strip_copyright(passages: Column) -> Column:
    def strip_notice(passage: Column) -> Column:
        # A substring check for the prefix is several times faster than running the regex.
        has_copyright = lower(passage).contains("copyright") | passage.contains("©")
        return when(has_copyright, regexp_replace(passage, _COPYRIGHT, "")).otherwise(
            passage
        )

    return transform(passages, strip_notice)


def _tokenize(text: Column) -> Column:
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(_WORD), 0)


def _with_bigrams(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return concat(words, array_compact(bigrams))


def _term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled ``frequency`` of each unigram and bigram in ``text``, by ``keys``."""
    terms = let(_tokenize(col("text")), _with_bigrams)
    grouped = df.select(*keys, explode(terms).alias("term")).groupBy(*keys, "term")
    return grouped.agg((1 + log(F.count("*"))).alias("frequency"))


def _build_inverted_index(templates: DataFrame) -> tuple[Lookup, float]:
    """Return a lookup of ``idf`` and ``postings`` by ``term``, and the IDF for unknown terms.

    Out-of-vocabulary terms get the mean IDF: they do not distinguish between licenses, but they
    still lower the similarity.
    """
    valid = (
        templates.dropna(subset=["license", "text"])
        .select("license", "text")
        .distinct()
    )
    keyed = valid.withColumn("template", xxhash64("license", "text"))
    counts = checkpoint(_term_frequencies(keyed, "template", "license"))
    num_licenses = counts.select("license").distinct().count()
    idf = log(
        1 + num_licenses / size(collect_set("license").over(Window.partitionBy("term")))
    )
    weighted = counts.withColumn("idf", idf).withColumn(
        "weight", expr("frequency * idf")
    )
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    postings = collect_list(struct("template", "license", "weight")).alias("postings")
    normalized = weighted.withColumn("weight", col("weight") / norm)
    index = Lookup.of(normalized.groupBy("term", "idf").agg(postings), ["term"])
    mean_idf = expr("try_divide(sum(idf * size(postings)), sum(size(postings)))")
    return index, index.table.agg(F.round(mean_idf, 6)).first()[0] or math.log(2)


def _match_templates(
    passages: DataFrame, index: Lookup, unknown_idf: float, min_similarity: float
) -> Lookup:
    """Return the best template ``match`` for each ``passage`` that meets ``min_similarity``."""
    weight = col("frequency") * coalesce("idf", lit(unknown_idf))
    terms = join_lookups(_term_frequencies(passages, "passage"), index).withColumn(
        "own_weight", weight
    )
    norm = sqrt(F.sum(col("own_weight") ** 2).over(Window.partitionBy("passage")))
    normalized = terms.select(
        "passage", "postings", (col("own_weight") / norm).alias("own_weight")
    )
    postings = normalized.select("passage", "own_weight", inline("postings"))
    similarities = postings.groupBy("passage", "template", "license").agg(
        F.round(F.sum(col("own_weight") * col("weight")), 9).alias("similarity"),
        F.count("*").alias("shared_terms"),
    )
    matches = similarities.filter(col("similarity") >= min_similarity).groupBy(
        "passage"
    )
    best_match = F.max(struct("similarity", "shared_terms", "license")).alias("match")
    return Lookup.of(matches.agg(best_match), ["passage"])


def _detect_declared_licenses(
    scanned: DataFrame, index: Lookup, unknown_idf: float, min_similarity: float
) -> Lookup:
    """Return ``license`` and ``similarity`` by ``file_no`` for files that declare a license."""
    passages = scanned.select("file_no", "governs", explode("passages").alias("text"))
    passages = passages.withColumn("passage", unhex(sha2("text", 256)))
    distinct = checkpoint(passages.select("passage", "text").distinct()).repartition(
        "passage"
    )
    best_matches = _match_templates(distinct, index, unknown_idf, min_similarity)
    # A single shared word may be a false positive (e.g. German "mit"), unless it is used as a name.
    is_name = (col("governs") | col("text").rlike(_CAPITALS)).alias("named")
    matched = inner_join_lookup(
        passages.select("file_no", "passage", is_name), best_matches
    ).filter("named OR match.shared_terms > 1 OR match.similarity = 1")
    max_strength = F.max(
        struct("match.shared_terms", "match.similarity", "match.license")
    )
    by_license = matched.groupBy("file_no", "match.license").agg(
        max_strength.alias("strength"), F.max("match.similarity").alias("similarity")
    )
    best_license = F.max(struct("strength", "license", "similarity"))
    by_file = by_license.groupBy("file_no").agg(best_license.alias("match"))
    return Lookup.of(
        by_file.select("file_no", "match.license", "match.similarity"), ["file_no"]
    )


def _resolve_inherited_licenses(files: DataFrame) -> Lookup:
    """Resolve each ``repo`` and ``directory`` against the nearest license files at or above it."""
    combined = struct(
        array_join(sort_array(collect_set("license")), " AND ").alias("license"),
        F.min("similarity").alias("similarity"),
        lit(True).alias("inherited"),
        F.min("path").alias("path"),
    )
    license_files = files.filter("governs").groupBy(
        "repo", col("directory").alias("ancestor")
    )
    dir_licenses = Lookup.of(
        license_files.agg(combined.alias("verdict")), ["repo", "ancestor"]
    )

    depths = indices(size("directory") + 1)
    ancestor = explode(transform(depths, lambda depth: F.slice("directory", 1, depth)))
    ancestors = (
        files.select("repo", "directory").distinct().withColumn("ancestor", ancestor)
    )
    nearest = max_by("verdict", size("ancestor")).alias("inheritance")
    inherited = (
        inner_join_lookup(ancestors, dir_licenses)
        .groupBy("repo", "directory")
        .agg(nearest)
    )
    return Lookup.of(inherited, ["repo", "directory"])
