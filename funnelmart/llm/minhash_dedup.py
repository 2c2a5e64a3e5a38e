"""Near-duplicate clustering using a chosen-path set similarity join over MinHash tokens (see ``chosen_paths``).

Each distinct shingle set traverses several independent trees, and Spark counts the sets that collide at each node.
Singleton nodes are pruned, small nodes are compared exhaustively on their full sets, and large nodes are split further.

Nearly identical sets collide at every depth, so each set is first compared with the lowest-id set it collides with.
This connects a duplicate cluster of any size in linear time. Nodes whose sets are already connected are skipped.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from funnelmart.llm.chosen_paths import Forest
from funnelmart.llm.frames import (
    deduplicate_by_id,
    select_document_texts,
    join_annotations,
)
from funnelmart.operators.components import connected_components
from funnelmart.operators.frames import aggregate, derive, project, union_all
from funnelmart.operators.groups import (
    join_groups_salted,
    collect_salts,
    with_group_aggregates,
)
from funnelmart.session import save

# Fixed overhead added to each set's shingle count, which limits the number of tiny sets per block.
_SET_WEIGHT = 400


def minhash_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    recall: float = 0.9999,
    depths: Sequence[int] = (5, 7, 9),
    leaf_sets: int = 64,
    block_shingles: int = 100_000,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Each document becomes a set of ``shingle_words``-word shingles, tokenized on whitespace with ASCII letters
    lowercased. A shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``percent`` percent. ``component_id`` is the lowest ``doc_id`` in the connected component, which is the one kept.

    Every match is verified on the full sets. Enough trees are used to find a pair exactly at the threshold with
    probability ``recall``, and more similar pairs are far less likely to be missed. The trees are fixed, so results are
    deterministic. Node sizes are checked at each of ``depths``, and nodes with more than ``leaf_sets`` sets continue to
    the next. At the final depth, all nodes are compared in pairs of blocks of about ``block_shingles`` shingles each,
    so no candidate is dropped.

    Texts are never truncated. Null or blank text has an empty set and matches nothing. Rows with a null ``doc_id`` are
    dropped, and duplicate ids keep the row with the maximum text. Other columns are ignored, and empty input returns
    no rows.
    """
    if not (
        0 < percent <= 100
        and 0 < recall < 1
        and depths
        and all(a < b for a, b in pairwise((0, *depths)))
    ):
        raise ValueError(
            "percent must be in (0, 100], recall in (0, 1), and depths must rise from above 0"
        )
    texts = select_document_texts(docs)
    forest = Forest(shingle_words, percent)
    n_trees = forest.trees_for(recall, depths[-1])
    signatures = save(
        texts.mapInArrow(
            forest.sign,
            "doc_id long, n_shingles long, fingerprint binary, signature binary",
        )
    )
    unique_sets = aggregate(
        signatures.filter("n_shingles > 0"),
        ["fingerprint", "n_shingles"],
        salts=collect_salts("doc_id"),
        doc_id="min(doc_id)",
        signature="first(signature)",
    )
    unique_sets = save(unique_sets)

    roots = project(
        unique_sets,
        "doc_id",
        "signature",
        nodes=f"transform(sequence(1, {n_trees}), tree -> xxhash64(tree))",
    )
    collisions = _find_node_collisions(_descend(roots, forest, depths[0]))
    doc_leaders = save(aggregate(collisions, ["doc_id"], leader="min(leader)"))
    candidate_texts = texts.join(doc_leaders, "doc_id", "left_semi")
    sets = save(
        candidate_texts.mapInArrow(forest.spell_out, "doc_id long, tokens binary")
    )
    compare = partial(
        _compare_candidates,
        sizes=unique_sets,
        sets=sets,
        forest=forest,
        block_shingles=block_shingles,
    )

    non_leaders = derive(doc_leaders.filter("doc_id != leader"), side="0")
    edges = compare(
        union_all(
            non_leaders,
            project(non_leaders, "leader", doc_id="leader", side="1").distinct(),
        )
    )
    components = doc_leaders.join(_label_components(edges), "doc_id", "left")
    components = save(
        project(components, "doc_id", side="coalesce(component_id, doc_id)")
    )
    edges = union_all(
        edges,
        compare(
            _find_candidate_leaves(
                collisions.drop("leader"),
                components,
                unique_sets,
                forest,
                depths,
                leaf_sets,
            )
        ),
    )

    clusters = unique_sets.join(_label_components(edges), "doc_id", "left")
    clusters = project(
        clusters, "fingerprint", "salts", component_id="coalesce(component_id, doc_id)"
    )
    members = signatures.select("doc_id", "n_shingles", "fingerprint")
    empty_docs = derive(members.filter("n_shingles = 0"), component_id="doc_id")
    labeled = union_all(
        join_groups_salted(
            members, clusters.hint("shuffle_hash"), ["fingerprint"], "doc_id"
        ),
        empty_docs,
    )
    return project(
        labeled, "doc_id", "n_shingles", "component_id", kept="doc_id = component_id"
    )


def drop_minhash_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Drop the near duplicates found by :func:`minhash_classes`, preserving all columns."""
    duplicates = save(
        minhash_classes(docs, shingle_words, percent)
        .filter("NOT kept")
        .select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _descend(frontier: DataFrame, forest: Forest, levels: int) -> DataFrame:
    inputs = frontier.select("doc_id", "signature", "nodes")
    return inputs.mapInArrow(
        partial(forest.descend, levels=levels), "doc_id long, node long"
    )


def _find_node_collisions(assignments: DataFrame) -> DataFrame:
    """Return the assignments to nodes with multiple sets, adding each node's lowest ``doc_id`` as ``leader``.

    Recomputing the traversal is cheaper than materializing it, so it runs twice: for the aggregation and for the join.
    """
    nodes = aggregate(
        assignments,
        ["node"],
        leader="min(doc_id)",
        last="max(doc_id)",
        salts=collect_salts("doc_id"),
    )
    shared_nodes = save(nodes.filter("leader < last").drop("last"))
    return save(
        join_groups_salted(
            assignments, shared_nodes.hint("shuffle_hash"), ["node"], "doc_id"
        )
    )


def _find_candidate_leaves(
    assignments: DataFrame,
    components: DataFrame,
    signatures: DataFrame,
    forest: Forest,
    depths: Sequence[int],
    leaf_sets: int,
) -> DataFrame:
    """Return the sets in nodes that still span multiple ``components``, splitting large nodes up to the maximum depth.

    Nodes with the same ``leader`` (lowest ``doc_id``) are merged, so a pair of sets is rarely compared more than once.
    """
    leaves = []
    for depth, next_depth in pairwise((*depths, None)):
        labeled = save(join_annotations(assignments, components))
        node_aggs = {
            "leader": "min(doc_id)",
            "sets": "count(*)",
            "is_open": "min(side) < max(side)",
        }
        unresolved = save(
            with_group_aggregates(labeled, ["node"], "doc_id", "is_open", **node_aggs)
        )
        oversized = unresolved.filter(f"sets > {leaf_sets}")
        if next_depth is None or oversized.isEmpty():
            return (
                union_all(unresolved, *leaves)
                .select("leader", "doc_id", "side")
                .distinct()
            )
        leaves.append(unresolved.filter(f"sets <= {leaf_sets}"))
        frontier = join_annotations(
            signatures, aggregate(oversized, ["doc_id"], nodes="collect_list(node)")
        )
        assignments = _descend(frontier, forest, next_depth - depth)


def _compare_candidates(
    members: DataFrame,
    sizes: DataFrame,
    sets: DataFrame,
    forest: Forest,
    block_shingles: int,
) -> DataFrame:
    """Return edges spanning all matches between ``members`` with the same ``leader`` but a different ``side``.

    The largest side by weight is hash-partitioned into blocks that are compared only with the other sides' blocks,
    never with each other. A huge duplicate cluster with a few unrelated sets therefore takes linear time.
    """
    weights = project(
        sizes, "doc_id", weight=f"least(n_shingles + {_SET_WEIGHT}, {block_shingles})"
    )
    members = save(join_annotations(members, weights))
    side_weights = aggregate(
        members, ["leader", "side"], weight="sum(weight)", salts=collect_salts("doc_id")
    )
    groups = aggregate(
        side_weights,
        ["leader"],
        main_side="max(struct(weight, side)).side",
        main_blocks=f"int(ceil(max(weight) / {block_shingles}))",
        other_blocks=f"int(ceil((sum(weight) - max(weight)) / {block_shingles}))",
        salts="bit_or(salts)",
    )
    blocks = derive(
        join_groups_salted(members, groups, ["leader"], "doc_id"),
        block="IF(side = main_side, other_blocks + pmod(hash(doc_id), main_blocks), pmod(hash(doc_id), other_blocks))",
        reach="other_blocks + IF(side = main_side, 0, main_blocks)",
    )
    paired = derive(
        join_annotations(sets, blocks),
        partner="explode(array_remove(sequence(0, reach - 1), block))",
    )
    tiles = project(
        paired,
        "leader",
        "doc_id",
        "tokens",
        low="least(block, partner)",
        high="greatest(block, partner)",
    )
    edges = tiles.groupBy("leader", "low", "high").applyInArrow(
        lambda tile: forest.link(tile), "one long, other long"
    )
    return save(edges)


def _label_components(edges: DataFrame) -> DataFrame:
    labels = with_group_aggregates(
        save(connected_components(edges)),
        ["component"],
        "node",
        component_id="min(node)",
    )
    return project(labels, "node AS doc_id", "component_id")
