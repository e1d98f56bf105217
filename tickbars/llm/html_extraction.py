"""Extract the main text of web pages by inferring each host's template.

The method follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
Tokens that a template emits together occur equally often on every page, so they share an
*occurrence vector* and form an equivalence class. A class is valid if, on all pages, its tokens
appear in the same order and it nests in the same slot of another class. The valid classes make up
the template; the rest is content.

Each vector is stored only as an XOR of per-page hashes, and validity is a logical AND over pages.
Both are partially aggregated before the shuffle, so no single task gets all pages of a large host.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.arrays import to_python_strings, split_batches
from tickbars.llm.corpus import deduplicate_by_key
from tickbars.llm.main_text import Template, main_blocks
from tickbars.llm.markup import Page
from tickbars.plans.joins import lookup_join
from tickbars.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[^:/?#]*:?//)?(?:[^/?#@]*@)?([^/?#\s]*)"

# Fraction of a host's pages that a tag or text token must exceed to be part of the template.
_TAG_SHARE, _TEXT_SHARE = 0.1, 0.5


def extract_main_text(pages: DataFrame, min_pages: int = 4) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``n_chars`` (in code points).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line. A token must appear on at least ``min_pages`` pages to be part
    of a template. A page with no host, or whose host has fewer pages, is processed on its own
    with an empty template.

    Null HTML produces an empty text, and pages are never truncated. Other columns are ignored,
    and ids are handled as in ``corpus.deduplicate_by_key``.
    """
    pages_with_hosts = _with_hosts(pages)
    constant = F.when(_is_template_text(), F.col("token"))
    slot = F.when(F.col("chars") > 0, F.struct("token", "prose", "chars"))
    templates = (
        infer_templates(pages, min_pages)
        .groupBy("host")
        .agg(
            F.collect_list(constant).alias("constants"),
            F.collect_list(slot).alias("slots"),
        )
    )

    def build_template(constants: list[int], slots: list[dict]) -> Template:
        sizes = {slot["token"]: (slot["prose"], slot["chars"]) for slot in slots}
        return Template(frozenset(constants), sizes)

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches, "html"):
            page_templates = _build_cached_by_host(
                shard, build_template, "constants", "slots"
            )
            articles = map(
                main_blocks, map(Page, to_python_strings(shard["html"])), page_templates
            )
            texts = pa.array(["\n\n".join(blocks) for blocks in articles], pa.string())
            yield shard.select(["page_id", "url"]).append_column("text", texts)

    joined = lookup_join(
        pages_with_hosts, materialize(templates), ["host"], spread="page_id", how="left"
    )
    extracted = joined.mapInArrow(
        extract_texts, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def infer_templates(pages: DataFrame, min_pages: int = 4) -> DataFrame:
    """Return the frequent tokens of each ``host`` with their equivalence classes.

    ``vector`` identifies the class of ``token``. ``valid`` indicates whether the class is part of
    the template, in which case it nests in the slot after the ``parent`` token. ``slot`` is the
    role of a text's enclosing element, or null for a tag. ``prose`` and ``chars`` are the mean
    non-link and total character counts per page in a start tag's element, excluding template text.
    """
    tokenized = materialize(
        _tokenize_pages(_with_hosts(pages).filter(F.col("host") != ""))
    )
    tokens = materialize(_find_frequent_tokens(tokenized, min_pages))
    classified = tokens.join(
        _resolve_class_nesting(tokenized, tokens), ["host", "vector"], "left"
    )

    def mean_content_size(size_col: str) -> Column:
        """Average a start tag's size per page, after subtracting the template text it includes."""
        slot_window = Window.partitionBy("host", F.coalesce("slot", "token"))
        template_size = F.sum(
            F.when(_is_template_text(), F.col(size_col)).otherwise(0)
        ).over(slot_window)
        return F.when(
            F.col("slot").isNull(), (F.col(size_col) - template_size) / F.col("n_pages")
        )

    sizes = {size_col: mean_content_size(size_col) for size_col in ("prose", "chars")}
    return classified.fillna({"valid": False}).withColumns(sizes)


def _is_template_text() -> Column:
    return F.col("valid") & F.col("slot").isNotNull()


def _with_hosts(pages: DataFrame) -> DataFrame:
    typed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    return deduplicate_by_key(typed_pages, "page_id", "html").withColumn("host", host)


def _build_cached_by_host(shard: pa.RecordBatch, build_fn, *list_cols: str) -> Iterator:
    """Yield ``build_fn`` applied to each row's list columns, cached per host within the shard."""
    cache = {}
    for row, host in enumerate(shard["host"].to_pylist()):
        if host not in cache:
            cache[host] = build_fn(
                *(shard[name][row].as_py() or [] for name in list_cols)
            )
        yield cache[host]


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's token ``sequence`` and statistics per distinct token (``tallies``)."""
    fields = ("token", "count", "slot", "prose", "chars")
    stats_type = pa.list_(pa.struct([(name, pa.int64()) for name in fields]))

    def compute_token_stats(page: Page) -> list[tuple]:
        rows = {
            token: [token, n, None, 0, 0] for token, n in Counter(page.tokens).items()
        }
        for block in page.blocks:
            rows[block.token][2] = block.element.role
            for row in (rows[block.token], rows[block.element.role]):
                row[3] += block.prose_chars
                row[4] += len(block.text)
        return list(map(tuple, rows.values()))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches, "html"):
            parsed_pages = map(Page, to_python_strings(shard["html"]))
            sequences, token_stats = zip(
                *((page.tokens, compute_token_stats(page)) for page in parsed_pages)
            )
            yield (
                shard.select(["page_id", "host"])
                .append_column("sequence", pa.array(sequences, pa.list_(pa.int64())))
                .append_column("tallies", pa.array(token_stats, stats_type))
            )

    stats_ddl = ", ".join(f"{name} long" for name in fields)
    schema = f"page_id long, host string, sequence array<long>, tallies array<struct<{stats_ddl}>>"
    return pages.mapInArrow(tokenize, schema)


def _find_frequent_tokens(tokenized: DataFrame, min_pages: int) -> DataFrame:
    """Return each host's frequent tokens with their occurrence ``vector``.

    A host has at most ten times as many frequent tokens as its average page has tokens.
    """
    tokens = (
        tokenized.select("page_id", "host", F.inline("tallies"))
        .groupBy("host", "token", "slot")
        .agg(
            F.bit_xor(F.xxhash64("page_id", "count")).alias("vector"),
            F.count("*").alias("n_pages"),
            F.sum("prose").alias("prose"),
            F.sum("chars").alias("chars"),
        )
        .filter(F.col("n_pages") >= min_pages)
    )
    page_counts = materialize(
        tokenized.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    threshold = F.when(F.col("slot").isNull(), _TAG_SHARE).otherwise(_TEXT_SHARE)
    frequent_tokens = tokens.join(page_counts, "host").filter(
        F.col("n_pages") > threshold * F.col("host_pages")
    )
    return frequent_tokens.drop("host_pages")


def _resolve_class_nesting(tokenized: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute the ``valid`` flag and ``parent`` token of each class that contains a tag.

    Text-only classes are excluded: they are content duplicated across pages, not template text.
    """
    has_tag = F.bool_or(F.col("slot").isNull()).over(
        Window.partitionBy("host", "vector")
    )
    members = tokens.withColumn("has_tag", has_tag).filter("has_tag")
    membership = F.array("token", "vector")
    classes = members.groupBy("host").agg(F.collect_list(membership).alias("classes"))

    def compute_nestings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches, "sequence", limit=1 << 18):
            nestings = map(
                nest,
                shard["sequence"].to_pylist(),
                _build_cached_by_host(shard, dict, "classes"),
            )
            hosts = shard["host"].to_pylist()
            unique_rows = {
                (host, *entry)
                for host, nesting in zip(hosts, nestings)
                for entry in nesting
            }
            columns = list(map(pa.array, zip(*unique_rows)))
            yield pa.record_batch(
                columns, ["host", "vector", "order", "parent", "intact"]
            )

    def is_consistent(name: str) -> Column:
        return F.min(name) == F.max(name)

    sequences = tokenized.select("page_id", "host", "sequence")
    return (
        lookup_join(sequences, materialize(classes), ["host"], spread="page_id")
        .mapInArrow(
            compute_nestings,
            "host string, vector long, order long, parent long, intact boolean",
        )
        .groupBy("host", "vector")
        .agg(
            (
                F.bool_and("intact") & is_consistent("order") & is_consistent("parent")
            ).alias("valid"),
            F.min("parent").alias("parent"),
        )
    )


def nest(
    sequence: list[int], class_of: dict[int, int]
) -> set[tuple[int, int, int, bool]]:
    """Return a page's class nesting as (class, token order hash, parent token, intact) tuples.

    A class is intact if its tokens always repeat in the same order and each repetition ends before
    the enclosing class continues. The parent is the most recent token of the enclosing class, or 0
    at the root.
    """
    sequence = [token for token in sequence if token in class_of]
    token_orders: dict[int, list[int]] = {}
    for token in dict.fromkeys(sequence):
        token_orders.setdefault(class_of[token], []).append(token)

    next_index = dict.fromkeys(token_orders, 0)
    invalid_classes = set()
    class_parents = set()
    token_stack = [0]
    for token in sequence:
        class_id = class_of[token]
        index = next_index[class_id]
        next_index[class_id] = (index + 1) % len(token_orders[class_id])
        if token_orders[class_id][index] != token:
            invalid_classes.add(class_id)
        if class_id in invalid_classes:
            continue
        if index == 0:
            class_parents.add((class_id, token_stack[-1]))
        else:
            while (unclosed_class := class_of[token_stack.pop()]) != class_id:
                invalid_classes.add(unclosed_class)
        if next_index[class_id]:
            token_stack.append(token)
    return {
        (
            class_id,
            hash(tuple(token_orders[class_id])),
            parent,
            class_id not in invalid_classes,
        )
        for class_id, parent in class_parents
    }
