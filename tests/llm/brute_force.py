"""Pure Python reference implementations of the Merkle manifest and the prefix trie."""

import hashlib
from collections import defaultdict

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_first_key(value) -> tuple:
    return value is not None, value


def leaf(row: dict) -> str:
    return sha256_hex(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in DOCUMENT_COLUMNS
        )
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's inclusion proof: the left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % fanout
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fanout]))
            )
        nodes = [
            sha256_hex(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [pos // fanout for pos in positions]
    return nodes[0], proofs


def manifest(rows: list[dict], fanout: int = 16) -> list[dict]:
    """Return each row with its ``leaf``, ``subroot``, ``root`` and ``proof`` added."""
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    rows = sorted(rows, key=lambda row: (nulls_first_key(row["doc_id"]), leaf(row)))
    groups = [[row for row in rows if row["source"] == source] for source in sources]
    subtrees = [
        build_merkle_tree([leaf(row) for row in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        row
        | {
            "leaf": leaf(row),
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root_from_proof(digest: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        digest = sha256_hex(left_siblings, digest, right_siblings)
    return digest


def group_turns_by_conversation(
    turns: list[tuple],
) -> dict[int | None, list[tuple[str, str]]]:
    """Group ``(conv_id, turn, role, text)`` rows into ordered ``(role, text)`` pairs per conversation."""
    turns_by_conversation = defaultdict(list)
    for conv_id, turn, role, text in turns:
        turns_by_conversation[conv_id].append(
            (nulls_first_key(turn), role or "", text or "")
        )
    return {
        conv_id: [row[1:] for row in sorted(rows)]
        for conv_id, rows in turns_by_conversation.items()
    }


def build_trie_nodes(paths: dict[int | None, list[tuple[str, str]]]) -> list[tuple]:
    """Return each node's ID, depth, parent ID, member/child/leaf counts, saved bytes and digest of the IDs ending there."""
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
    node_ids = {
        node: min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        for node, ids in members.items()
    }

    nodes, leaf_counts, saved_bytes = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        ids, child_nodes = members[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_bytes[node] = sum(saved_bytes[child] for child in child_nodes) + (
            len(ids) - 1
        ) * len(node[-1][1].encode() if node else b"")
        terminal_ids = sorted(
            member_id
            for member_id in ids
            if member_id is not None and len(paths[member_id]) == len(node)
        )
        position = node_ids[node], len(node), node_ids[node[:-1]] if node else None
        nodes.append(
            (
                *position,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                saved_bytes[node],
                sha256_hex(",".join(map(str, terminal_ids))),
            )
        )
        children[node[:-1]].append(node)
    return sorted(nodes, key=repr)
