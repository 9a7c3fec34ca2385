"""Plain-Python reference implementations giving the expected output of each structure job.

Each job method produces dicts that contain at least the job's columns. Canonical SMILES depend on
the implementation, so ``smiles`` and ``scaffold`` hold structure identities instead of text.
"""

import math
from collections import Counter, defaultdict
from functools import cached_property
from itertools import combinations
from operator import itemgetter
from statistics import fmean

import pandas as pd
import pyarrow.parquet as pq

from tests.brute_force import properties
from tests.brute_force.structures import from_line, from_record, from_smiles


def group_rows(rows, *columns) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return dict(groups)


def distinct(rows, column) -> set:
    return {row[column] for row in rows}


def is_finite_number(value) -> bool:
    return value is not None and math.isfinite(value)


class ReferenceLibrary:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def table(self, name: str) -> list[dict]:
        """Read a table's rows, deduplicated and sorted by ID (the first column)."""
        table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        by_id = {row[table.column_names[0]]: row for row in table.to_pylist()}
        return [by_id[key] for key in sorted(by_id)]

    def decoded(self, name: str, text_column: str, parser=from_smiles) -> list[dict]:
        rows = [
            row | {"structure": parser(row[text_column])} for row in self.table(name)
        ]
        for row in rows:
            structure = row["structure"]
            row["smiles"] = structure and structure.identity
            row["scaffold"] = structure and structure.scaffold.identity
        return rows

    @cached_property
    def entries(self):
        return self.decoded("smiles_list", "input_smiles")

    @cached_property
    def lines(self):
        return self.decoded("smiles_lines", "line_text", from_line)

    @cached_property
    def records(self):
        return self.decoded("sdf_records", "record_text", from_record)

    @cached_property
    def measurements(self):
        return self.decoded("activities", "smiles")

    @cached_property
    def candidates(self):
        return self.decoded("candidates", "input_smiles")

    @cached_property
    def queries(self):
        return [
            row
            for row in self.decoded("screen_queries", "input_smiles")
            if row["structure"]
        ]

    @cached_property
    def atom_types(self):
        return self.table("atom_types")

    @cached_property
    def compounds(self):
        named = [
            row | {"compound_name": f"Compound_{n}"}
            for n, row in enumerate(self.entries, 1)
        ]
        valid = [row for row in named if row["structure"]]
        first_positions = {}
        for compound_id, row in enumerate(valid):
            row["compound_id"] = compound_id
            row["scaffold_atoms"] = len(row["structure"].scaffold.atoms)
            row["first_pos"] = first_positions.setdefault(
                row["scaffold"], row["source_pos"]
            )
        return valid

    def describe(self, row: dict) -> dict:
        values = properties.descriptors(row["structure"])
        values = values | properties.compute_crippen_descriptors(
            row["structure"], self.atom_types
        )
        return row | values | properties.compute_rule_flags(values)

    @cached_property
    def described(self):
        return list(map(self.describe, self.compounds))

    @cached_property
    def source_rows(self):
        sources = [
            ("smiles_list", self.entries, "source_pos"),
            ("smiles_lines", self.lines, "line_id"),
            ("sdf_records", self.records, "record_id"),
        ]
        return [
            r | {"source_table": t, "row_id": r[key]}
            for t, rows, key in sources
            for r in rows
        ]

    def _from_files(self, rows, get_name):
        by_file = sorted(group_rows(rows, "file_name").items())
        rows = [
            row | {"line_no": n}
            for _, group in by_file
            for n, row in enumerate(group, 1)
        ]
        valid = [(n, row) for n, row in enumerate(rows, 1) if row["structure"]]
        for compound_id, (n, row) in enumerate(valid):
            atoms = row["structure"].atoms
            yield row | {
                "compound_id": compound_id,
                "record_no": row["line_no"],
                "compound_name": get_name(row, f"Compound_{n}"),
                "heavyatomcount": len(atoms),
                "n_hydrogens": sum(atom[3] for atom in atoms),
                "net_charge": sum(atom[1] for atom in atoms),
            }

    def load_smiles_files(self):
        def get_name(row, default):
            return [*row["line_text"].strip(" \t\r").split("\t"), default][1]

        return self._from_files(self.lines, get_name)

    def load_sdf_files(self):
        def get_title(row, _):
            return row["record_text"].split("\n")[0].removesuffix("\r")

        return self._from_files(self.records, get_title)

    def load_smiles_list(self):
        return self.compounds

    assign_scaffolds = load_smiles_list

    def descriptor_table(self):
        return self.described

    descriptor_composition = descriptor_logp_mr = descriptor_hbond = descriptor_table
    descriptor_tpsa = descriptor_rotatable = descriptor_rings = descriptor_table
    descriptor_balaban = descriptor_bertz = descriptor_table

    def drug_like_filter(self):
        return [row for row in self.described if row["drug_like"]]

    def ingest_rejects(self):
        return [row for row in self.source_rows if not row["structure"]]

    def merged_registry(self):
        valid = [row for row in self.source_rows if row["structure"]]
        without_stereo = [
            row | {"smiles": row["structure"].flat.identity} for row in valid
        ]
        for smiles, rows in group_rows(without_stereo, "smiles").items():
            source_counts = Counter(row["source_table"] for row in rows)
            yield {
                "first_table": rows[0]["source_table"],
                "first_id": rows[0]["row_id"],
                "n_list": source_counts["smiles_list"],
                "n_lines": source_counts["smiles_lines"],
                "n_sdf": source_counts["sdf_records"],
                "n_suppliers": len(distinct(rows, "supplier") - {None}),
                "smiles": smiles,
            }

    def atom_table(self):
        for row in self.compounds:
            structure = row["structure"]
            for atom_no, (symbol, charge, isotope, hydrogens) in enumerate(
                structure.atoms
            ):
                yield {
                    **{
                        "source_pos": row["source_pos"],
                        "atom_no": atom_no,
                        "symbol": symbol,
                    },
                    **{
                        "charge": charge,
                        "isotope": isotope or None,
                        "h_count": hydrogens,
                    },
                    "n_neighbours": len(structure.neighbours[atom_no]),
                    "in_ring": atom_no in structure.ring_atoms,
                    "aromatic": structure.is_aromatic(atom_no),
                }

    def bond_table(self):
        for row in self.compounds:
            for bond, bond_type in row["structure"].types.items():
                ring_sizes = [
                    len(ring) for ring in row["structure"].rings if bond in ring
                ]
                yield {
                    **{
                        "source_pos": row["source_pos"],
                        "atom_a": min(bond),
                        "atom_b": max(bond),
                    },
                    **{"bond_type": bond_type, "n_rings": len(ring_sizes)},
                    "smallest_ring": min(ring_sizes, default=None),
                }

    def structure_groups(self):
        for smiles, rows in group_rows(self.compounds, "smiles").items():
            yield {
                **{
                    "first_pos": rows[0]["source_pos"],
                    "n_compounds": len(rows),
                    "smiles": smiles,
                },
                "n_spellings": len(distinct(rows, "input_smiles")),
            }

    def stream_new_structures(self):
        for rows in group_rows(self.compounds, "smiles").values():
            dated = sorted(
                (row for row in rows if row["listed_at"]), key=itemgetter("listed_at")
            )
            yield (dated or rows)[0] | {"n_entries": len(rows)}

    def stream_file_ingest(self):
        for file_name, rows in group_rows(self.lines, "file_name").items():
            loaded = [row for row in rows if row["structure"]]
            yield {
                **{
                    "file_name": file_name,
                    "n_lines": len(rows),
                    "n_loaded": len(loaded),
                },
                "n_rejected": len(rows) - len(loaded),
                "n_structures": len(distinct(loaded, "smiles")),
            }

    def scaffold_analysis(self):
        series = sorted(
            group_rows(self.compounds, "scaffold").values(), key=len, reverse=True
        )
        for rank, rows in enumerate(series, 1):
            members = [row["source_pos"] for row in rows]
            yield rows[0] | {
                "n_compounds": len(rows),
                "scaffold_rank": rank,
                "members": members,
            }

    scaffold_members = scaffold_analysis

    def stream_top_scaffolds(self):
        return list(self.scaffold_analysis())[:10]

    def stream_library_upsert(self):
        current = {
            row["source_pos"]: row | {"change_id": None} for row in self.compounds
        }
        changes = self.decoded("library_changes", "input_smiles")
        for change in sorted(changes, key=itemgetter("changed_at", "change_id")):
            if change["change_kind"] == "withdraw":
                current.pop(change["source_pos"], None)
            elif change["change_kind"] == "put" and change["structure"]:
                current[change["source_pos"]] = change
        return current.values()

    def library_upsert(self):
        return map(self.describe, self.stream_library_upsert())

    def candidate_novelty(self):
        structures, scaffolds = [
            group_rows(self.compounds, key) for key in ("smiles", "scaffold")
        ]
        for row in self.candidates:
            novelty = "new_scaffold" if row["structure"] else "invalid"
            matches = []
            if row["smiles"] in structures:
                novelty = "known_structure"
                matches = structures[row["smiles"]]
            elif row["scaffold"] in scaffolds:
                novelty = "known_scaffold"
                matches = scaffolds[row["scaffold"]]
            match_pos = min(distinct(matches, "source_pos"), default=None)
            yield row | {
                "novelty": novelty,
                "match_pos": match_pos,
                "n_matches": len(matches),
            }

    def supplier_scorecard(self):
        by_smiles = group_rows(self.compounds, "smiles")
        exclusive = {
            key
            for key, rows in by_smiles.items()
            if len(distinct(rows, "supplier")) == 1
        }
        for supplier, rows in group_rows(self.entries, "supplier").items():
            valid = [row for row in self.described if row["supplier"] == supplier]
            yield {
                **{"supplier": supplier, "n_entries": len(rows)},
                "n_invalid": len(rows) - len(valid),
                "n_drug_like": sum(row["drug_like"] is True for row in valid),
                "n_structures": len(distinct(valid, "smiles")),
                "n_exclusive": len(distinct(valid, "smiles") & exclusive),
                "n_scaffolds": len(distinct(valid, "scaffold")),
            }

    def supplier_overlap(self):
        by_supplier = group_rows(self.compounds, "supplier")
        for a, b in combinations(sorted(by_supplier.keys() - {None}), 2):
            left = distinct(by_supplier[a], "smiles")
            right = distinct(by_supplier[b], "smiles")
            if n_shared := len(left & right):
                overlap = n_shared / len(left | right)
                yield {
                    "supplier_a": a,
                    "supplier_b": b,
                    "n_shared": n_shared,
                    "overlap": overlap,
                }

    @cached_property
    def usable(self):
        return [
            row
            for row in self.measurements
            if row["structure"] and is_finite_number(row["activity"])
        ]

    @cached_property
    def labels(self):
        structures = group_rows(self.compounds, "smiles")
        return [
            structures[smiles][0]
            | {
                "n_measurements": len(rows),
                "activity": fmean(row["activity"] for row in rows),
                "last_measured_at": max(
                    distinct(rows, "measured_at") - {None}, default=None
                ),
            }
            for smiles, rows in group_rows(self.usable, "smiles").items()
            if smiles in structures
        ]

    def label_join(self):
        return self.labels

    stream_label_means = label_join

    def training_rows(self):
        return [
            row for row in map(self.describe, self.labels) if row["logp"] is not None
        ]

    def label_audit(self):
        library_smiles = distinct(self.compounds, "smiles")
        counts = Counter()
        for row in self.measurements:
            outcome = "matched" if row["smiles"] in library_smiles else "not_in_library"
            outcome = (
                outcome if is_finite_number(row["activity"]) else "missing_activity"
            )
            counts[row["lab"], outcome if row["structure"] else "invalid_smiles"] += 1
        return [
            {"lab": lab, "outcome": o, "n_measurements": n}
            for (lab, o), n in counts.items()
        ]

    def lab_agreement(self):
        means_by_lab = defaultdict(list)
        for rows in group_rows(
            [r for r in self.usable if r["lab"] is not None], "smiles"
        ).values():
            for lab, lab_rows in group_rows(rows, "lab").items():
                if others := [row["activity"] for row in rows if row["lab"] != lab]:
                    means_by_lab[lab].append(
                        (fmean(row["activity"] for row in lab_rows), fmean(others))
                    )
        for lab, pairs in means_by_lab.items():
            mean = fmean(observed for observed, _ in pairs)
            ss_res = sum((observed - consensus) ** 2 for observed, consensus in pairs)
            ss_tot = sum((observed - mean) ** 2 for observed, _ in pairs)
            yield {
                **{
                    "lab": lab,
                    "n_structures": len(pairs),
                    "rmse": math.sqrt(ss_res / len(pairs)),
                },
                "r2": 1 - ss_res / ss_tot if ss_tot else None,
            }

    def scaffold_activity(self):
        series = group_rows(self.compounds, "scaffold")
        for scaffold, rows in group_rows(self.labels, "scaffold").items():
            activities = [row["activity"] for row in rows]
            yield rows[0] | {
                "n_structures": len(distinct(series[scaffold], "smiles")),
                "n_labelled": len(rows),
                "n_active": sum(round(activity, 6) >= 7 for activity in activities),
                "min_activity": min(activities),
                "mean_activity": fmean(activities),
                "max_activity": max(activities),
            }

    def series_expansion(self):
        active = [
            r for r in self.scaffold_activity() if r["n_active"] and r["scaffold_atoms"]
        ]
        best_activity = {row["scaffold"]: row["max_activity"] for row in active}
        tested = distinct(self.labels, "smiles")
        for smiles, (row, *_) in group_rows(self.described, "smiles").items():
            if (
                smiles not in tested
                and row["scaffold"] in best_activity
                and row["drug_like"]
            ):
                yield row | {"best_activity": best_activity[row["scaffold"]]}

    def fp_circular(self):
        for row in self.compounds:
            yield row | {
                "n_features": len(properties.circular_features(row["structure"]))
            }

    def fp_path(self):
        for row in self.compounds:
            yield row | {"n_subgraphs": properties.count_subgraphs(row["structure"])}

    def _with_keys(self, rows):
        patterns = self.table("key_patterns")
        fps = [properties.key_bits(row["structure"], patterns) for row in rows]
        return [
            row | {"key_bits": bits, "n_on": len(bits)} for row, bits in zip(rows, fps)
        ]

    @cached_property
    def keyed(self):
        return self._with_keys(self.compounds)

    def fp_keys(self):
        return self.keyed

    def _key_hits(self):
        for query in self._with_keys(self.queries):
            scores = [
                properties.tanimoto(query["key_bits"], r["key_bits"])
                for r in self.keyed
            ]
            hits = [
                r | {"similarity": s} for r, s in zip(self.keyed, scores) if s >= 0.7
            ]
            yield query, sorted(hits, key=lambda hit: -hit["similarity"])

    def key_screen(self):
        for query, hits in self._key_hits():
            for rank, hit in enumerate(hits[:100], 1):
                yield hit | {"query_id": query["query_id"], "hit_rank": rank}

    def scaffold_hops(self):
        for query, hits in self._key_hits():
            for scaffold, hops in group_rows(hits, "scaffold").items():
                if scaffold != query["scaffold"] and hops[0]["scaffold_atoms"]:
                    yield hops[0] | {"query_id": query["query_id"], "n_hops": len(hops)}

    def _violations(self) -> dict:
        counts = Counter(row["lipinski_violations"] for row in self.described)
        return {
            str(violations): n
            for violations, n in counts.items()
            if violations is not None
        }

    def library_report(self):
        df = pd.DataFrame(self.described)
        series = list(self.scaffold_analysis())
        flags = {
            "lipinski": "drug_like",
            "veber": "veber_compliant",
            "lead_like": "lead_like",
        }
        overview = {item: df[flag].eq(True).sum() for item, flag in flags.items()}
        sections = {
            "overview": overview | {"total": len(df)},
            "violations": self._violations(),
        }
        rows = [("scaffolds", "distinct", "count", len(series))]
        rows.append(("scaffolds", "largest_group", "count", series[0]["n_compounds"]))
        for section, counts in sections.items():
            rows += [(section, item, "count", n) for item, n in counts.items()]
            rows += [
                (section, item, "percent", 100 * n / len(df))
                for item, n in counts.items()
            ]
        for column in (
            "molwt",
            "logp",
            "tpsa",
            "numhdonors",
            "numhacceptors",
            "numrotatablebonds",
        ):
            metrics = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")
            rows += [
                ("descriptors", column, *stat)
                for stat in zip(metrics, df[column].describe())
            ]
        rows = [(*row, None) for row in rows]
        for rank, top in enumerate(series[:10], 1):
            rows.append(
                (
                    "top_scaffolds",
                    str(rank),
                    "count",
                    top["n_compounds"],
                    top["first_pos"],
                )
            )
        return [
            dict(zip(("section", "item", "metric", "amount", "first_pos"), r))
            for r in rows
        ]

    def dashboard_tables(self):
        df = pd.DataFrame(self.described)
        low, high = df.molwt.min(), df.molwt.max()
        bins = Counter(
            min(30, 1 + math.floor(30 * (x - low) / (high - low))) for x in df.molwt
        )
        corr = df[
            ["molwt", "logp", "tpsa", "numrotatablebonds", "numaromaticrings"]
        ].corr()
        classes = df.drug_like.map({True: "Drug-like", False: "Not Drug-like"})
        panels = {
            "molwt_histogram": {str(bin_no): bins[bin_no] for bin_no in range(1, 31)},
            "drug_like_share": classes.value_counts(),
            "correlation": {f"{a}:{b}": corr[a][b] for a in corr for b in corr},
            "violations": self._violations(),
            "chemical_space": {"points": df.logp.count()},
            "complexity_vs_size": {"points": len(df)},
        }
        for panel, amounts in panels.items():
            yield from [
                {"panel": panel, "item": i, "amount": x} for i, x in amounts.items()
            ]
