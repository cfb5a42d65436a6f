"""Merkle manifest of a corpus: a root hash over all documents and a short inclusion proof for each.

Each source has a tree over its documents, and a top-level tree combines the source subroots. Each
level is built with a window over blocks of consecutive nodes. Fixed-offset lags and leads fetch a
node's neighbours, and non-siblings are masked using its slot in its run (sibling group) and the run
length. The first child in each run computes the parent hash. No window or join key has to cover an
entire source.

Proofs are stored once per run of leaves and expanded per document only on read.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lag,
    lead,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    substr,
    transform,
    when,
)

from panelcast.llm.ordering import with_offsets
from panelcast.llm.tables import doc_id, materialize, store_at
from panelcast.operators.joins import join_lookup

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16

_RUNS_PER_BLOCK = 128
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """The persisted tables of a Merkle manifest.

    ``leaves`` holds each document's position and leaf-level siblings, ``branches`` the rest of the proof
    for each run of leaves, and ``sources`` each ``source`` with its ``n_docs``, ``subroot`` and the ``root``.
    """

    leaves: DataFrame
    branches: DataFrame
    sources: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a manifest written by ``write_manifest``."""
        return cls(
            *(
                spark.read.parquet(f"{folder}/{name}")
                for name in ("leaves", "branches", "sources")
            )
        )

    def root(self) -> str | None:
        """Return the root hash of the corpus, or None if the corpus is empty."""
        first_row = self.sources.select("root").first()
        return first_row and first_row.root

    def proofs(self) -> DataFrame:
        """Return each ``doc_id`` in the manifest with its ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level, from the leaf up, holding the concatenated sibling digests
        ``before`` and ``after`` the node.
        """
        return self._with_proofs(self.leaves)

    def verify(
        self,
        docs: DataFrame,
        fields: Sequence[str] = LEAF_FIELDS,
        trusted: str | None = None,
    ) -> DataFrame:
        """Return ``proofs`` with the root recomputed from ``docs`` (``folded_root``) and a ``verified`` flag.

        Each leaf is matched to a document with the same digest, falling back to the minimum digest among
        documents with the same id. If neither exists, ``folded_root`` is null and verification fails.
        Anyone who can tamper with the documents may also be able to rewrite the manifest. Pass a separately
        stored ``trusted`` root to verify against it instead of the manifest's own root.
        """
        doc_digests = materialize(
            docs.select(doc_id(), leaf_digest(fields).alias("digest")).distinct(),
            "presented",
        )
        min_digests = doc_digests.groupBy(col("doc_id").alias("its_id")).agg(
            F.min("digest").alias("namesake")
        )
        leaves = self.leaves.join(
            doc_digests.select("digest", col("digest").alias("equal")), "digest", "left"
        )
        leaves = leaves.join(
            materialize(min_digests, "presented-ids"),
            col("doc_id").eqNullSafe(col("its_id")),
            "left",
        )
        proofs = self._with_proofs(
            leaves, coalesce("equal", "namesake").alias("presented")
        )
        recomputed_df = proofs.withColumn(
            "folded_root", compute_root_from_proof(col("presented"), col("proof"))
        ).drop("presented")
        expected_root = col("root") if trusted is None else lit(trusted.lower())
        return recomputed_df.withColumn(
            "verified", col("folded_root").eqNullSafe(expected_root)
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Diff against a previous manifest without reading any document text.

        Returns each differing ``doc_id`` with a ``change`` of ``added``, ``removed`` or ``changed``.
        ``n_added`` and ``n_removed`` count leaves, so duplicate rows count separately, and null is treated
        as a regular id. Sources with matching subroots are skipped.
        """
        subroot_diff = _diff_key_counts(
            self.sources, previous.sources, ["source", "subroot"]
        )
        changed_trees = materialize(
            subroot_diff.select(
                _tree_key().alias("tree"), lit(True).alias("differs")
            ).distinct(),
            "changed-trees",
        )
        leaf_dfs = (
            manifest.leaves.select("tree", "doc_id", "digest")
            for manifest in (self, previous)
        )
        leaf_diff = _diff_key_counts(
            *(
                join_lookup(df, changed_trees, ["tree"]).filter("differs")
                for df in leaf_dfs
            ),
            ["doc_id", "digest"],
        )
        counts = leaf_diff.groupBy("doc_id").agg(
            expr("sum(greatest(net, 0)) AS n_added"),
            expr("sum(greatest(-net, 0)) AS n_removed"),
        )
        change_type = (
            when(col("n_removed") == 0, "added")
            .when(col("n_added") == 0, "removed")
            .otherwise("changed")
        )
        return counts.select(
            "doc_id", change_type.alias("change"), "n_added", "n_removed"
        )

    def unlisted(
        self, docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS
    ) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of documents whose digest is not in the manifest (added or changed)."""
        manifest_digests = self.leaves.select(col("digest").alias("leaf")).distinct()
        return docs.select(doc_id(), leaf_digest(fields).alias("leaf")).join(
            manifest_digests, "leaf", "left_anti"
        )

    def _with_proofs(self, leaves: DataFrame, *extra_columns: Column) -> DataFrame:
        proofs = _descend(leaves, self.branches)
        return proofs.select(
            "doc_id",
            col("digest").alias("leaf"),
            "subroot",
            "root",
            "proof",
            *extra_columns,
        )


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = LEAF_FIELDS,
    fanout: int = FANOUT,
) -> Manifest:
    """Hash each row's ``fields`` (which must include ``doc_id``) into a leaf and write the trees to ``folder``.

    Each source's leaves are sorted by ``doc_id`` (nulls first), then digest; duplicate rows get separate
    leaves. Until one node remains, each run of ``fanout`` digests is hashed into a parent, including a
    trailing run of one. Subroots are sorted bytewise by source, with the null source first.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2.")
    leaves = docs.select(
        _tree_key().alias("tree"), doc_id(), leaf_digest(fields).alias("digest")
    )
    leaves = store_at(
        _with_siblings(_with_positions(leaves, "doc_id", "digest"), fanout),
        f"{folder}/leaves",
    )
    lower_levels, subroots = _build_upper_levels(leaves, fanout)

    subroots = subroots.select(
        lit("").alias("tree"), col("tree").alias("below"), "digest"
    )
    subroots = materialize(
        _with_siblings(_with_positions(subroots, "below"), fanout), "subroots"
    )
    upper_levels, root = _build_upper_levels(subroots, fanout)

    nodes = root.select(
        "tree",
        "position",
        col("digest").alias("root"),
        array().cast(_PROOF_SCHEMA).alias("proof"),
    )
    for level in reversed(upper_levels):
        nodes = _descend(level, nodes).select(nodes.columns)
    subroot_proofs = _descend(subroots, nodes).selectExpr(
        "below AS tree", "0L AS position", "digest AS subroot", "root", "proof"
    )
    nodes = subroot_proofs = materialize(subroot_proofs, "tops")
    for level in reversed(lower_levels):
        nodes = _descend(level, nodes).select(nodes.columns)

    doc_counts = leaves.filter(col("position") == 0).select(
        "tree", col("width").alias("n_docs")
    )
    source = when(col("tree") != "", substr(col("tree"), lit(2))).alias("source")
    sources = subroot_proofs.join(doc_counts, "tree").select(
        source, "n_docs", "subroot", "root"
    )
    return Manifest(
        leaves,
        store_at(nodes, f"{folder}/branches"),
        store_at(sources, f"{folder}/sources"),
    )


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    encoded_fields = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return _sha256_concat(*encoded_fields)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: _sha256_concat(step.before, digest, step.after),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return _sha256_concat(
        concat_ws("", transform(proof, lambda step: concat(step.before, step.after)))
    )


def _sha256_concat(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _tree_key() -> Column:
    """Return a non-null join key for a source's tree. The null source sorts before the empty string."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _diff_key_counts(
    current_df: DataFrame, previous_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose row counts differ, with ``net`` as the current count minus the previous count."""
    deltas = current_df.select(*keys, lit(1).alias("net")).union(
        previous_df.select(*keys, lit(-1))
    )
    return deltas.groupBy(*keys).agg(F.sum("net").alias("net")).filter(col("net") != 0)


def _with_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's zero-based ``position`` within its ``tree`` and the ``width`` of that level."""
    return with_offsets(nodes, order_by, lit(1), ["tree"]).withColumnsRenamed(
        {"offset": "position", "total": "width"}
    )


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add each node's sibling group (``run``), index in it (``slot``), and sibling digests ``before`` and ``after``."""
    block_window = Window.partitionBy(
        "tree", expr(f"position div {fanout * _RUNS_PER_BLOCK}")
    ).orderBy("position")
    slot = col("position") % fanout
    offsets = range(1, fanout)
    run_length = least(col("width") - (col("position") - slot), lit(fanout))
    left_siblings = [
        when(offset <= slot, lag("digest", offset).over(block_window))
        for offset in reversed(offsets)
    ]
    right_siblings = [
        when(slot + offset < run_length, lead("digest", offset).over(block_window))
        for offset in offsets
    ]
    return nodes.select(
        "*",
        expr(f"position div {fanout}").alias("run"),
        slot.alias("slot"),
        concat_ws("", *left_siblings).alias("before"),
        concat_ws("", *right_siblings).alias("after"),
    )


def _build_upper_levels(
    level: DataFrame, fanout: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the intermediate levels above ``level`` and each tree's root. Roots of shorter trees propagate unchanged."""
    levels = []
    max_width = level.agg(F.max("width")).first()[0] or 0
    parent_digest = when(
        col("width") > 1, _sha256_concat(col("digest"), col("after"))
    ).otherwise(col("digest"))
    parent_width = expr(f"(width + {fanout - 1}) div {fanout}")
    while True:
        first_children = level.filter(col("slot") == 0)
        parents = first_children.select(
            "tree", "run", parent_width, parent_digest
        ).toDF("tree", "position", "width", "digest")
        if (max_width := -(-max_width // fanout)) <= 1:
            return levels, parents
        levels.append(level := materialize(_with_siblings(parents, fanout), "level"))


def _descend(level: DataFrame, parents: DataFrame) -> DataFrame:
    """Join each node to its parent and prepend the node's siblings to the parent's ``proof``."""
    # Use a sort-merge join: proofs are highly repetitive, so their on-disk size understates the memory a broadcast needs.
    joined_df = level.join(
        parents.withColumnRenamed("position", "run").hint("merge"), ["tree", "run"]
    )
    extended_proof = concat(array(struct("before", "after")), "proof")
    return joined_df.withColumn(
        "proof", when(col("width") > 1, extended_proof).otherwise(col("proof"))
    )
