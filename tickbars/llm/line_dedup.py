"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with the segment-partition join in ``segments``. Probes are shuffled as
hashes, and only lines that share a probe are fetched and compared. All steps use built-in
DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.columns import WORD_PATTERN, fingerprint, let, quoted
from tickbars.llm.corpus import select_document_texts, deduplicate_by_key
from tickbars.llm.edit_distance import edit_distance
from tickbars.llm.segments import find_shared_probes, split_skewed_buckets, with_probes
from tickbars.session import get_shuffle_partitions
from tickbars.workspace import materialize

# Buckets with more probes than this are salted across multiple tasks.
_PROBES_PER_TASK = 512

# Shorter segments would put unrelated lines into the same bucket.
_MIN_SEGMENT_LENGTH = 4


def deduplicate_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = 36
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_exact`` and ``n_near`` per document.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and position. A line is dropped if it equals
    an earlier line (``n_exact``), or else if it is within ``max_edits`` of an earlier line and both
    have at least ``min_chars`` code points (``n_near``). Lines are compared against the original
    input, including lines that are themselves dropped.

    Blank lines are always kept and are not counted. Null text is treated as empty, and texts are
    never truncated. Other columns are ignored, and ids are handled as in
    ``corpus.deduplicate_by_key``.
    """
    if min_chars < _MIN_SEGMENT_LENGTH * (max_edits + 1):
        raise ValueError(
            f"min_chars must allow {_MIN_SEGMENT_LENGTH} code points for each segment"
        )
    texts = select_document_texts(documents)
    first_occurrences = materialize(
        _find_first_occurrences(texts, max_edits, min_chars)
    )
    regular_probes, skewed_probes = find_shared_probes(first_occurrences)
    probes = _with_lines(regular_probes, texts)
    if skewed_probes is not None:
        skewed_with_lines = _with_lines(
            skewed_probes, texts.join(skewed_probes, "doc_id", "left_semi")
        )
        probes = probes.unionByName(split_skewed_buckets(skewed_with_lines, max_edits))
    near_duplicates = _find_near_duplicates(probes, max_edits)
    annotated_texts = texts.join(
        _collect_line_numbers(first_occurrences, "firsts"), "doc_id", "left"
    ).join(_collect_line_numbers(near_duplicates, "near"), "doc_id", "left")
    return _rebuild_texts(annotated_texts)


def drop_repeated_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = 36
) -> DataFrame:
    """Apply ``deduplicate_lines`` to the documents, preserving all their columns.

    A document is dropped if all its non-blank lines are removed. Documents that had none are kept,
    with null text replaced by an empty string. ``n_chars`` is recomputed if the column exists.
    """
    documents = deduplicate_by_key(documents)
    result = deduplicate_lines(documents, max_edits, min_chars)
    retained = result.filter(
        (result.n_lines == 0) | (result.n_exact + result.n_near < result.n_lines)
    )
    rewritten = retained.select("doc_id", "text").join(
        documents.drop("text").hint("shuffle_hash"), "doc_id"
    )
    with_lengths = rewritten.withColumn("n_chars", F.length("text").cast("long"))
    return with_lengths.select(*map(quoted, documents.columns))


def _find_first_occurrences(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and ``probes`` for each distinct line's first occurrence."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    probes = F.when(F.col("length") >= min_chars, F.col("probes"))
    occurrence = F.struct("doc_id", "line_no", probes.alias("probes"))
    return (
        with_probes(lines.filter(F.col("line").rlike(WORD_PATTERN)), max_edits)
        .select(fingerprint("line").alias("content"), occurrence.alias("occurrence"))
        .groupBy("content.high", "content.low")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _with_lines(probes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each probe to its ``line`` and add the line's ``length`` and ``parity``."""
    probes_by_line = (
        probes.repartition("doc_id")
        .groupBy("doc_id", "line_no")
        .agg(F.collect_list(F.struct("probe", "probe_no", "size")).alias("probes"))
    )
    probes_by_doc = probes_by_line.groupBy("doc_id").agg(
        F.collect_list(F.struct("line_no", "probes")).alias("wanted")
    )
    line_entries = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "wanted", lambda entry: entry.withField("line", lines[entry.line_no])
        ),
    )
    return (
        texts.join(probes_by_doc.hint("shuffle_hash"), "doc_id")
        .select("doc_id", F.inline(line_entries))
        .withColumns(
            {"length": F.length("line"), "parity": _character_parity(F.col("line"))}
        )
        .select("doc_id", "line_no", "line", "length", "parity", F.inline("probes"))
    )


def _character_parity(line: Column) -> Column:
    """Return a 64-bit mask of character classes with odd counts. An edit flips at most two bits."""
    one = F.lit(1).cast("long")

    def flip_bit(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", one, F.ascii(character) % 64)
        )

    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), flip_bit)


def _find_near_duplicates(probes: DataFrame, max_edits: int) -> DataFrame:
    """Return the probes that match an earlier line within ``max_edits`` in the segment index.

    The semi-join stops at a probe's first match and never materializes the candidate pairs.
    """
    max_salts = get_shuffle_partitions(probes.sparkSession)
    n_salts = F.least(F.ceil(F.col("size") / _PROBES_PER_TASK), F.lit(max_salts)).cast(
        "int"
    )
    salted_probes = probes.withColumn(
        "slice", F.pmod(F.hash("doc_id", "line_no"), n_salts)
    ).alias("later")
    index = (
        probes.withColumn("slice", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .filter(F.col("probe_no") <= max_edits)
        .alias("index")
    )

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"index.{name}"), F.col(f"later.{name}")

    (doc_id, later_doc_id), (line_no, later_line_no) = get_column_pair(
        "doc_id"
    ), get_column_pair("line_no")
    (length, later_length), (parity, later_parity) = get_column_pair(
        "length"
    ), get_column_pair("parity")
    is_candidate = (
        (F.bit_count(parity.bitwiseXOR(later_parity)) <= 2 * max_edits)
        & (F.abs(length - later_length) <= max_edits)
        & (
            (doc_id < later_doc_id)
            | ((doc_id == later_doc_id) & (line_no < later_line_no))
        )
    )
    is_near_duplicate = (
        F.when(is_candidate, edit_distance(*get_column_pair("line"), max_edits))
        <= max_edits
    )
    same_bucket = [
        left == right for left, right in map(get_column_pair, ("probe", "slice"))
    ]
    return salted_probes.join(
        index.hint("merge"), [*same_bucket, is_near_duplicate], "left_semi"
    )


def _collect_line_numbers(lines: DataFrame, name: str) -> DataFrame:
    lines_by_doc = (
        lines.select("doc_id", "line_no").repartition("doc_id").groupBy("doc_id")
    )
    return lines_by_doc.agg(F.collect_set("line_no").alias(name)).hint("shuffle_hash")


def _rebuild_texts(annotated_texts: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and first occurrences, excluding near duplicates."""
    first_occurrences, near_duplicates = (
        F.coalesce(name, F.array().cast("array<int>")) for name in ("firsts", "near")
    )

    def rebuild_document(lines: Column) -> Column:
        def build_result(blank_line_nos: Column) -> Column:
            retained_line_nos = F.sort_array(
                F.concat(
                    blank_line_nos, F.array_except(first_occurrences, near_duplicates)
                )
            )
            n_lines = (F.size(lines) - F.size(blank_line_nos)).cast("long")
            return F.struct(
                F.array_join(
                    F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
                ).alias("text"),
                n_lines.alias("n_lines"),
                (n_lines - F.size(first_occurrences)).alias("n_exact"),
                F.size(near_duplicates).cast("long").alias("n_near"),
            )

        line_nos = F.sequence(F.lit(0), F.size(lines) - 1)
        return let(
            F.filter(line_nos, lambda line_no: ~lines[line_no].rlike(WORD_PATTERN)),
            build_result,
        )

    return annotated_texts.select(
        "doc_id", F.inline(F.array(let(F.split("text", "\n"), rebuild_document)))
    )
