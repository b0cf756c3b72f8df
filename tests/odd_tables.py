"""Generate a small synthetic test dataset that consists mostly of edge cases.

Values are drawn from small pools, so edits are often no-ops, revert each other or match by chance.
The change feed includes deliberately malformed lines.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratalog.sources.tables import SCHEMAS

NAN = float("nan")
IDS = [
    -(2**62),
    -1001,
    -1000,
    -1,
    0,
    999,
    1000,
    2**53,
    2**53 + 1,
    2**63 - 1,
    *range(1, 61),
]
VERSIONS = [
    1,
    2,
    7,
    30,
    59,
    60,
    61,
    79,
    80,
    89,
    90,
    91,
    99,
    100,
    101,
    109,
    110,
    111,
    120,
]
CELL_VALUES = {
    "title": [None, "", "a", "A", "a ", "\u00e9", "e\u0301", 'say "x"\n\t\\'],
    "category": [None, "", "tools", "Tools"],
    "price_cents": [None, 0, -5, 7, 2**40],
    "weight": [None, NAN, 0.0, -0.0, 1.5],
    "linked_id": [None, None, 1, 2, 3, -1, 2**53, 777],
    "tags": [None, [], [None], [""], ["a", "b"], ["b", "a"], ["a", None], ["a,b"]],
}
LINES = [
    "",
    "",
    "a",
    "A",
    "a\r",
    " a",
    "end",
    "end",
    "\U0001f9e9",
    *(f"line {number}" for number in range(12)),
]
PATHS = [
    "a.txt",
    "A.txt",
    "dir/b c",
    "\u00e9",
    "",
    "x\ny",
    *(f"src/{number}" for number in range(6)),
]
SITES = ["origin", "origin", "Origin", "a/b=c", ""]


def write(tables: dict[str, list[dict]], output_dir: Path) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = (
        _generate_catalogue(rng)
        | generate_repositories(rng, sizes=[60, 25, 8, 1])
        | {"lineitem": _generate_line_items(rng)}
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: Random) -> datetime:
    """Return a random timestamp, biased toward exact hours and New York's daylight saving time gap."""
    edge_cases = [
        datetime(2025, 4, 1, 12),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 6),
        datetime(2024, 12, 31, 23, 59),
    ]
    if rng.random() < 0.3:
        return rng.choice(edge_cases)
    return datetime(2025, 1, 1) + timedelta(
        hours=rng.randrange(24 * 119), microseconds=rng.choice([0, 1, 250_000])
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_catalogue(rng: Random) -> dict[str, list[dict]]:
    templates = [dict.fromkeys(CELL_VALUES)] + [
        {name: rng.choice(pool) for name, pool in CELL_VALUES.items()} for _ in range(2)
    ]

    def make_payload() -> dict:
        name = rng.choice(list(CELL_VALUES))
        return rng.choice(templates) | (
            {name: rng.choice(CELL_VALUES[name])} if rng.random() < 0.4 else {}
        )

    def make_change(version: int, seq: int) -> dict:
        record_id = 1 if rng.random() < 0.33 else rng.choice(IDS)
        op = rng.choice(["insert", "update", "upsert", "delete"])
        return {
            "record_id": record_id,
            "_version": version,
            "_seq": seq,
            "_op": op,
        } | make_payload()

    def make_change_log(versions: list[int], size: int) -> list[dict]:
        rows = [
            make_change(rng.choice(versions), seq)
            for seq in rng.sample(range(-(2**23), 2**24), size)
        ]
        for row in rows:
            row |= {
                "editor": rng.choice([None, "ann", "bo"]),
                "received_at": _random_timestamp(rng),
            }
            row |= {"edited_at": _random_timestamp(rng) if rng.random() < 0.9 else None}
            row |= (
                {"tags": rng.choice([["erase"], [None, "erase"], ["Erase"]])}
                if rng.random() < 0.008
                else {}
            )
        return _with_duplicates(rng, rows)

    forks = [
        ("repricing", None, 60),
        ("trial-1", None, 89),
        ("trial-2", 1, 91),
        ("trial-3", 2, 80),
        ("trial-6", 3, 82),
    ]
    forks += [
        ("old", None, 0),
        ("closed", None, 30),
        ("same fork", None, 60),
        ("new", None, 120),
        ("idle", None, 95),
    ]
    branches = [
        {
            "branch_id": branch_id,
            "branch_name": name,
            "parent_branch_id": parent_id,
            "fork_version": fork_version,
            "is_open": name != "closed",
        }
        for branch_id, (name, parent_id, fork_version) in enumerate(forks)
    ]
    edited_branch_forks = {
        branch["branch_id"]: branch["fork_version"] for branch in branches[:-1]
    } | {99: 50}
    base = {record_id: make_payload() for record_id in IDS if rng.random() < 0.75}

    def make_edited_snapshot() -> list[dict]:
        record_ids = [record_id for record_id in IDS if rng.random() < 0.75]
        return [
            {"record_id": record_id}
            | (
                base[record_id]
                if record_id in base and rng.random() < 0.4
                else make_payload()
            )
            for record_id in record_ids
        ]

    staged = [
        make_change(0, seq) | {"read_version": rng.choice([None, 60, 110, 120])}
        for seq in range(150)
    ]
    for edit in rng.sample(staged, 40):
        edit |= rng.choice(
            [
                {"record_id": None},
                *({"_op": op} for op in (None, "", "DELETE", " update")),
            ]
        )
    return {
        "main_log": make_change_log(VERSIONS, 1200),
        "main_versions": [
            {
                "_version": version,
                "committed_at": _random_timestamp(rng)
                + timedelta(days=999 * (version > 100)),
            }
            | {
                "release_tag": {
                    0: "empty",
                    30: "",
                    60: "r1",
                    61: "r1",
                    62: "r2",
                    130: "future",
                }.get(version)
            }
            for version in {*VERSIONS, 0, 62, 130} - {79}
        ],
        "table_branches": branches,
        "branch_log": [
            row | {"branch_id": branch_id}
            for branch_id, fork_version in edited_branch_forks.items()
            for row in make_change_log(
                [fork_version + 1, fork_version + 2, fork_version + 4], 50
            )
        ],
        "snap_base": [{"record_id": record_id} | row for record_id, row in base.items()]
        + [{"record_id": 4242} | make_payload()],
        "snap_ours": make_edited_snapshot(),
        "snap_theirs": make_edited_snapshot(),
        "staged_edits": _with_duplicates(rng, staged),
        "feed_lines": [
            {
                "line_id": line_id,
                "received_at": _random_timestamp(rng),
                "sender": rng.choice([None, "a", "A"]),
            }
            | {"line": _generate_feed_line(rng, make_change(121, rng.randrange(4)))}
            for line_id in range(400)
        ],
    }


def _generate_feed_line(rng: Random, change: dict) -> str | None:
    fields = [
        (name, json.dumps(value, ensure_ascii=rng.random() < 0.5))
        for name, value in change.items()
    ]
    literals = [
        "null",
        "true",
        '"7"',
        "7",
        "-0",
        "7.0",
        "7e0",
        "1e400",
        str(2**63),
        str(-(2**63)),
        "9" * 50,
        "07",
        "+7",
    ]
    literals += [
        "[]",
        "[null]",
        "[1]",
        '["a",1]',
        '[["a"]]',
        "{}",
        '{"a":1}',
        '"\\u0069nsert"',
        '"\t"',
        "'a'",
        '"\\x"',
    ]
    if rng.random() < 0.4:
        name = fields.pop(rng.randrange(len(fields)))[0]
        replacement = rng.choice([name] * 5 + [name.upper(), "", "title"]), rng.choice(
            literals
        )
        if rng.random() < 0.9:
            fields.append(replacement)
    rng.shuffle(fields)
    line = (
        "{"
        + rng.choice([",", " ,\n"]).join(
            f'"{name}": {literal}' for name, literal in fields
        )
        + "}"
    )
    corrupted_lines = [
        None,
        "",
        "null",
        "7",
        '"text"',
        line[:-1],
        line[:-1] + ",}",
        f"[{line}]",
        f" {line}\r\n",
        "\ufeff" + line,
    ]
    corrupted_lines += [
        line + suffix for suffix in (" x", "]", ",1]", "}", line, "," + line, "// note")
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.15 else line


def generate_repositories(rng: Random, sizes: list[int]) -> dict[str, list[dict]]:
    """Generate commit graphs with merges, file edits, renames and missing rows. IDs and timestamps are unordered."""
    ids = iter(rng.sample(range(2**60, 2**60 + 10**6), 20 * sum(sizes)))
    commits, revisions, refs = [], [], []
    for repo_id, size in enumerate(sizes):
        trees: dict[int, dict[str, dict]] = {}
        for _ in range(size):
            recent_ids = list(trees)[-6:] or [None]
            parent_id, merged_id = (
                rng.choice(recent_ids) if rng.random() < prob else None
                for prob in (0.96, 0.35)
            )
            commit = {"commit_id": next(ids), "repo_id": repo_id}
            tree = trees[commit["commit_id"]] = dict(trees.get(parent_id, {}))
            revisions += _edit_tree(
                rng,
                tree,
                (commit | {"revision_id": revision_id} for revision_id in ids),
            )
            metadata = {
                "author": rng.choice([None, "ann", "Ann"]),
                "check_failed": rng.choice([None, True, False]),
            }
            commits.append(
                commit
                | {
                    "parent_id": parent_id,
                    "merged_id": merged_id,
                    "committed_at": _random_timestamp(rng),
                }
                | metadata
            )
        ref_keys = {
            (
                rng.choice(SITES),
                rng.choice(["branch", "tag"]),
                rng.choice(["main", "Main", "\uffff", "\U0001f9e9", "v1"]),
            )
            for _ in trees
        }
        for site, kind, name in sorted(
            ref_keys | ({("origin", "branch", "main")} if size > 10 else set())
        ):
            ref = {
                "ref_id": next(ids),
                "repo_id": repo_id,
                "site": site,
                "kind": kind,
                "ref_name": name,
            }
            refs.append(ref | {"commit_id": rng.choice([*trees, 404])})
    commits, revisions = (
        [row for row in rows if rng.random() < 0.96] for rows in (commits, revisions)
    )
    return {
        "file_commits": _with_duplicates(rng, commits),
        "file_revisions": revisions,
        "file_refs": refs,
    }


def _edit_tree(rng: Random, tree: dict[str, dict], revision_keys) -> list[dict]:
    revisions, templates = [], [None, "", "a\nend\n"]
    for path in sorted(
        rng.sample(PATHS, rng.choice([0, 1, 1, 1, 2, 4, 9])),
        key=lambda path: path not in tree,
    ):
        prior = tree.pop(path, {})
        lines = (
            (prior.get("file_text") if prior else rng.choice(templates[-3:])) or ""
        ).split("\n")
        for _ in range(rng.randrange(3)):
            start = rng.randint(0, len(lines))
            lines[start : start + rng.randrange(2)] = rng.choices(
                LINES, k=rng.randrange(4)
            )
        op = "insert" if not prior else rng.choice(["update", "update", "delete"])
        text = None if op == "delete" or rng.random() < 0.05 else "\n".join(lines)
        revisions.append(
            next(revision_keys)
            | {
                "file_path": path,
                "prior_id": prior.get("revision_id"),
                "_op": op,
                "file_text": text,
            }
        )
        if op == "delete":
            templates += [prior["file_text"]] * 2
        else:
            tree[path] = revisions[-1]
    return revisions


def _generate_line_items(rng: Random) -> list[dict]:
    return [
        {"l_orderkey": rng.randrange(30), "l_linenumber": rng.choice([None, 1, 2])}
        | {
            "l_quantity": rng.choice([NAN, NAN, NAN, None]),
            "l_returnflag": rng.choice(["A", "A", "A", "a"]),
        }
        for _ in range(150)
    ]
