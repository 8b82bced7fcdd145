"""Near-duplicate document clustering using a Chosen Path set similarity join.

Based on Christiani, Pagh and Sivertsen (2018). Each tree node routes its documents to a few child
nodes by their MinHash tokens, so two documents collide on a branch with probability equal to their
Jaccard similarity. Nodes are split until they are small enough for an all-pairs comparison.
Independent trees are added until the false negative probability is low enough.

- Documents with identical shingle sets are deduplicated before the trees are built.
- A node is split, with no depth limit, as long as a sample of its members shows that splitting saves
  comparisons. This separates documents that only share a passage. Large nodes are split with
  shuffles, and nodes that fit in a single task are split further within that task.
- Pairs within a node are filtered by parity bitmaps, whose Hamming distance is a lower bound on the
  size of the sets' symmetric difference. Remaining candidates are verified on their full shingle sets.
- Only connectivity matters, so each node first emits a spanning forest instead of all candidate pairs.
  A second pass covers the pairs left unresolved when a candidate fails verification.
- Nodes that remain oversized contain near-identical documents. They are connected block by block, and
  only members outside the largest component are then compared with all other members.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_union,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    every,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gaugeline.llm.batches import Words, to_list_array, map_texts
from gaugeline.llm.bloom_cascade import bloom_prefilter
from gaugeline.llm.chosen_paths import (
    MEMBER_SAMPLE_SIZE,
    TOKEN_DTYPE,
    ChosenPaths,
    Subtree,
    should_split,
)
from gaugeline.llm.components import connected_components
from gaugeline.llm.expressions import text_or_empty
from gaugeline.plans.lookups import join_lookup
from gaugeline.plans.sizing import materialize, repartition_for_expansion

_HASH_BATCH_SIZE = 512
_MAX_BITMAP_BITS = 1 << 17
# Sort-merge join exploded ids to signatures or texts: both sides grow with the corpus, and no size estimate bounds either.
_MERGE_JOIN_HINT = "merge"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def near_duplicate_groups(
    docs: DataFrame, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Assign each row of ``docs`` (integer ``doc_id``, ``text``) to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    Text is tokenized on ASCII whitespace, with only A to Z lowercased. A text shorter than the shingle
    width produces a single shingle. Null or blank texts have no shingles and never match. Rows with a
    null id never match and are always kept. Rows that share an id are treated as one document, which
    can match on any of its texts. Other columns are ignored.
    """
    signatures = materialize(_compute_signatures(docs, paths))
    eligible = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    signature_aggs = [
        any_value(name).alias(name)
        for name in ("n_shingles", "roots", "tokens", "bitmap")
    ]
    id_bounds = F.min("doc_id").cast("long").alias("id"), F.max("doc_id").alias(
        "last_id"
    )
    unique_signatures = materialize(
        eligible.groupBy("fingerprint").agg(*id_bounds, *signature_aggs)
    )
    canonical_ids = unique_signatures.filter(col("id") < col("last_id")).select(
        "fingerprint", "id"
    )
    exact_edges = join_lookup(
        eligible.select("fingerprint", "doc_id"), canonical_ids, "fingerprint"
    ).select("doc_id", "id")

    groups, oversized = _grow_trees(unique_signatures, paths)
    if oversized is not None:
        groups = groups.unionByName(
            _assign_blocks(oversized, paths).select("ids"), allowMissingColumns=True
        )
    groups = materialize(
        groups.distinct().withColumn("group", xxhash64("ids", "branch"))
    )
    unique_signatures = materialize(
        bloom_prefilter(
            unique_signatures.drop("roots"),
            "id",
            groups.select(explode("ids")).distinct(),
        )
    )
    candidates = materialize(
        _generate_candidate_pairs(
            groups,
            unique_signatures.withColumn("component", col("id")),
            paths,
            spanning=True,
        )
    )
    checked_pairs = _verify_pairs(
        materialize(candidates.select("a", "b").distinct()), docs, paths
    )
    labels = connected_components(
        checked_pairs.filter("linked").select("a", "b").union(exact_edges)
    )

    rejected_pairs = candidates.join(
        checked_pairs.filter(~col("linked")), ["a", "b"], "left_semi"
    )
    unresolved = groups.join(rejected_pairs, "group", "left_semi")
    if oversized is not None:
        unresolved = unresolved.unionByName(
            _pair_blocks(_attach_component_labels(oversized, labels), paths),
            allowMissingColumns=True,
        )
    extra_pairs = (
        _generate_candidate_pairs(
            unresolved,
            _attach_component_labels(unique_signatures, labels),
            paths,
            spanning=False,
        )
        .select("a", "b")
        .distinct()
    )
    extra_pairs = materialize(extra_pairs.join(checked_pairs, ["a", "b"], "left_anti"))
    if not extra_pairs.isEmpty():
        labels = connected_components(
            _verify_pairs(extra_pairs, docs, paths)
            .filter("linked")
            .select("a", "b")
            .union(labels)
        )

    labelled = _attach_component_labels(
        signatures.select("doc_id", "n_shingles", col("doc_id").alias("id")), labels
    )
    is_canonical = col("doc_id").eqNullSafe(col("component"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Repeated rows are deduplicated."""
    id_counts = near_duplicate_groups(docs, paths).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    unique_docs = join_on_doc_id(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_doc_id(materialize(repeated_ids), "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_signatures(docs: DataFrame, paths: ChosenPaths) -> DataFrame:
    """Compute each document's shingle count, fingerprint, parity bitmap and MinHash tokens.

    Root tokens keep the full hash, while tokens for deeper levels are truncated.
    """
    n_roots = paths.n_roots
    n_hashes = paths.n_roots + paths.n_tokens
    permutations = (
        np.random.default_rng(paths.seed).integers(
            1 << 63, size=(n_hashes, 1), dtype=np.uint64
        )
        * 2
        + 1
    )

    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = list(_shingle_hashes(texts, paths.shingle_words))
        minhashes = np.full((len(shingle_sets), n_hashes), np.iinfo(np.uint64).max)
        for shingles, minhash in zip(shingle_sets, minhashes):
            for start in range(0, len(shingles), _HASH_BATCH_SIZE):
                np.minimum(
                    minhash,
                    (permutations * shingles[start : start + _HASH_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=minhash,
                )
        return [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            to_list_array(
                np.arange(len(shingle_sets) + 1) * n_roots,
                minhashes[:, :n_roots].ravel().view(np.int64),
            ),
            pa.array(
                map(bytes, (minhashes[:, n_roots:] >> 16).astype(TOKEN_DTYPE)),
                pa.binary(),
            ),
            pa.array(map(_parity_bitmap, shingle_sets), pa.binary()),
        ]

    schema = "n_shingles BIGINT, fingerprint BINARY, roots ARRAY<BIGINT>, tokens BINARY, bitmap BINARY"
    return map_texts(docs, "text", "doc_id", compute_batch, schema)


def _shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text. Texts with fewer than ``width`` words are zero-padded."""
    words = Words.of(pc.ascii_lower(texts))
    padded = np.insert(
        words.hashes()[words.codes], np.repeat(words.offsets[1:], width), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = (hashes ^ padded[shift : shift + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    for start, n_words in zip(starts.tolist(), np.diff(words.offsets).tolist()):
        doc_hashes = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        yield np.concatenate(
            [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
        )


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap with one bit per hash bucket, set if the bucket holds an odd number of shingles.

    The width is a power of two, so a wider bitmap can be XOR-folded to match a narrower one.
    """
    width = min(max(4 << len(shingles).bit_length(), 64), _MAX_BITMAP_BITS)
    bucket_counts = np.bincount(
        (shingles & np.uint64(width - 1)).view(np.int64), minlength=width
    )
    return np.packbits(bucket_counts.astype(np.uint8) & 1, bitorder="little").tobytes()


def _grow_trees(
    signatures: DataFrame, paths: ChosenPaths
) -> tuple[DataFrame, DataFrame | None]:
    """Split tree nodes until they fit in a task or no longer benefit from splitting.

    Returns the nodes that fit in a task (``ids``, ``branch``) and the members of oversized nodes
    (``node``, ``id``, ``size``). The latter is ``None`` if there are no oversized nodes.
    """
    roots = signatures.select("id", posexplode("roots").alias("branch", "token"))
    tokens = signatures.select("id", "tokens")
    members = roots.select(
        "id", col("branch").cast("long"), xxhash64("branch", "token").alias("node")
    )
    task_sized_dfs, oversized_dfs = [], []
    while True:
        node_sizes = members.groupBy("node").agg(count("*").alias("size"))
        large_nodes = materialize(node_sizes.filter(col("size") > paths.task_size))
        if large_nodes.isEmpty():
            task_sized_dfs.append(members)
            break
        with_size = join_lookup(members, large_nodes, "node", "left")
        task_sized_dfs.append(with_size.filter(col("size").isNull()).drop("size"))
        large_node_members = materialize(with_size.filter(col("size").isNotNull()))
        split_decisions = materialize(
            _evaluate_splits(large_node_members, tokens, paths).drop("size")
        )
        any_splits, all_split = split_decisions.agg(
            some("splits"), every("splits")
        ).first()
        with_decision = join_lookup(large_node_members, split_decisions, "node")
        if not all_split:
            oversized_dfs.append(
                with_decision.filter(~col("splits")).select("node", "id", "size")
            )
        if not any_splits:
            break
        members = materialize(
            _assign_child_nodes(with_decision.filter("splits"), tokens, paths)
        )
    nodes = (
        reduce(DataFrame.unionByName, task_sized_dfs)
        .groupBy("node", "branch")
        .agg(_sorted_ids())
        .filter(size("ids") > 1)
    )
    # Leaves need no branch. Setting it to null lets identical leaves from different trees be deduplicated.
    nodes = nodes.select(
        "ids", when(size("ids") > paths.leaf_size, col("branch")).alias("branch")
    )
    return nodes, (
        reduce(DataFrame.unionByName, oversized_dfs) if oversized_dfs else None
    )


def _evaluate_splits(
    members: DataFrame, tokens: DataFrame, paths: ChosenPaths
) -> DataFrame:
    """Decide whether to split each node, returning ``node``, ``size`` and ``splits``.

    The savings are estimated from one small sample per ``task_size`` members.
    """

    def estimate_savings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            savings = (
                paths.saved_by_splitting(sample.as_py()) for sample in batch["sample"]
            )
            yield batch.select(["node", "size"]).append_column(
                "saved", pa.array(savings, pa.float64())
            )

    sampled = members.withColumn("draw", pmod(xxhash64("node", "id"), "size"))
    sampled = sampled.filter(
        col("draw") < MEMBER_SAMPLE_SIZE * ceil(col("size") / paths.task_size)
    )
    sampled = sampled.hint(_MERGE_JOIN_HINT).join(
        bloom_prefilter(tokens, "id", sampled.select("id")), "id"
    )
    sample_agg = sort_array(collect_list(struct("draw", "tokens")))["tokens"].alias(
        "sample"
    )
    samples = sampled.groupBy(
        "node", "size", floor(col("draw") / MEMBER_SAMPLE_SIZE).alias("number")
    ).agg(sample_agg)
    estimates = samples.mapInArrow(
        estimate_savings, "node BIGINT, size BIGINT, saved DOUBLE"
    ).groupBy("node", "size")
    return estimates.agg(
        should_split(col("size"), avg("saved"), paths.task_size).alias("splits")
    )


def _assign_child_nodes(
    members: DataFrame, tokens: DataFrame, paths: ChosenPaths
) -> DataFrame:
    """Assign each member to its child nodes at the next tree level."""
    first_child = paths.first_child(col("branch"))
    token_bytes = lit(TOKEN_DTYPE.itemsize)
    children = explode(sequence(first_child, first_child + paths.fan_out - 1))
    token = col("tokens").substr(
        paths.token_of(col("branch")) * token_bytes + 1, token_bytes
    )
    with_tokens = members.hint(_MERGE_JOIN_HINT).join(
        bloom_prefilter(tokens, "id", members.select("id").distinct()), "id"
    )
    node = xxhash64("node", "branch", token).alias("node")
    return with_tokens.withColumn("branch", children).select("id", "branch", node)


def _assign_blocks(oversized: DataFrame, paths: ChosenPaths, *within: str) -> DataFrame:
    """Hash-partition the members of oversized nodes into blocks, sized so that two fit in a task."""
    block = pmod(xxhash64("node", "id"), ceil(2 * col("size") / paths.task_size)).alias(
        "block"
    )
    return oversized.groupBy("node", *within, block).agg(_sorted_ids())


def _pair_blocks(oversized: DataFrame, paths: ChosenPaths) -> DataFrame:
    """Build two-block groups that cover all pairs in an oversized node, except those within its largest component."""
    component_sizes = oversized.groupBy("node", "component").count()
    main_components = component_sizes.groupBy("node").agg(
        F.max(struct("count", "component")).alias("main")
    )
    is_main = col("component") == col("main.component")
    n_main = col("main.count")
    block_cols = {
        "is_main": is_main,
        "size": when(is_main, n_main).otherwise(col("size") - n_main),
    }
    blocks = materialize(
        _assign_blocks(
            join_lookup(oversized, main_components, "node").withColumns(block_cols),
            paths,
            "is_main",
        )
    )
    non_main_blocks = blocks.filter(~col("is_main")).select(
        "node", col("block").alias("own"), col("ids").alias("own_ids")
    )
    block_pairs = join_lookup(blocks, non_main_blocks, "node").filter(
        col("is_main") | (col("own") <= col("block"))
    )
    return (
        block_pairs.select(array_union("own_ids", "ids").alias("ids"))
        .withColumn("group", xxhash64("ids"))
        .distinct()
    )


def _sorted_ids() -> Column:
    return sort_array(collect_set("id")).alias("ids")


def _attach_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _generate_candidate_pairs(
    groups: DataFrame, signatures: DataFrame, paths: ChosenPaths, spanning: bool
) -> DataFrame:
    """Generate candidate pairs with ``a`` < ``b`` within each size-bounded ``group``."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_arrays = []
            for group, branch, rows in zip(
                batch["group"].to_pylist(),
                batch["branch"].to_pylist(),
                batch["members"],
            ):
                pairs = Subtree(rows.values, paths, spanning).pairs(branch)
                pair_arrays.append(
                    np.fromiter(
                        ((group, *sorted(pair)) for pair in pairs), (np.int64, 3)
                    )
                )
            yield pa.record_batch(
                list(np.concatenate(pair_arrays).T.copy()), names=["group", "a", "b"]
            )

    members = (
        groups.select("group", "branch", explode("ids").alias("id"))
        .hint(_MERGE_JOIN_HINT)
        .join(signatures, "id")
    )
    tokens = when(col("branch").isNotNull(), col("tokens")).otherwise(lit(b""))
    members_agg = collect_list(
        struct("n_shingles", "id", "component", "tokens", "bitmap")
    ).alias("members")
    nodes = (
        repartition_for_expansion(members.withColumn("tokens", tokens), ["group"])
        .groupBy("group", "branch")
        .agg(members_agg)
    )
    return nodes.mapInArrow(generate_pairs, "group BIGINT, a BIGINT, b BIGINT")


def _verify_pairs(pairs: DataFrame, docs: DataFrame, paths: ChosenPaths) -> DataFrame:
    """Flag pairs that meet the Jaccard threshold as ``linked``, using exact full-text shingles rather than hashes."""

    def to_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[shift:]
                    for shift in range(min(paths.shingle_words, len(words)))
                )
            )
        )

    def meets_threshold(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= paths.percent * (
            len(left) + len(right) - n_shared
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingled_pairs = (
                [map(to_shingles, texts.as_py()) for texts in row]
                for row in zip(batch["of_a"], batch["of_b"])
            )
            linked = [
                any(meets_threshold(*sets) for sets in product(*pair))
                for pair in shingled_pairs
            ]
            yield batch.select(["a", "b"]).append_column(
                "linked", pa.array(linked, pa.bool_())
            )

    texts = docs.select(
        col("doc_id").alias("id"), text_or_empty("text").cast("binary").alias("text")
    )
    endpoints = pairs.withColumn("id", explode(array("a", "b")))
    endpoints = endpoints.hint(_MERGE_JOIN_HINT).join(
        bloom_prefilter(texts, "id", endpoints.select("id")), "id"
    )
    text_aggs = [
        collect_set(when(col("id") == col(side), col("text"))).alias(f"of_{side}")
        for side in "ab"
    ]
    return materialize(
        endpoints.groupBy("a", "b")
        .agg(*text_aggs)
        .mapInArrow(verify_batches, "a BIGINT, b BIGINT, linked BOOLEAN")
    )
