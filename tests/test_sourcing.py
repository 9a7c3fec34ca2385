"""Tests for SDF data field parsing and supplier offer selection, using synthetic catalogues."""

from ligandry.plans import loading
from tests.helpers import assert_same_rows, make_table_like, write_tables
from tests.odd_rows import make_sdf_record

ETHANOL = make_sdf_record("ethanol", "C C O H", [(1, 2, 1), (2, 3, 1), (3, 4, 1)])
AMINAL = make_sdf_record("M  END", "C C N O", [(1, 2, 1), (2, 3, 1), (2, 4, 1)])
METHANE = make_sdf_record("> <STOCK_MG>", "C", [])


def add_stock_field(molblock: str, stock: str, extra_fields: str = "") -> str:
    return f"{molblock}> <STOCK_MG>\n{stock}\n\n{extra_fields}"


def test_selects_best_offer_per_candidate(spark, tables, tmp_path):
    zero_or_invalid_stock = [
        "0",
        "+5",
        "5 ",
        "5.0",
        "",
        "5\n6",
        "٥",
        "9223372036854775808",
    ]
    edge_case_fields = ">  7 <NOTE> (x)\none\n> <ORDER_CODE>\n$$$$ too\n\nstray\n> DT1\nv\n\n> <EMPTY>\n"
    duplicate_code_fields = "> <ORDER_CODE>\nA\n1\n\n> <ORDER_CODE>\nB\n"
    records_by_file = {
        "_a.sdf": [
            add_stock_field(make_sdf_record("broken", "Zz", []), "99"),
            add_stock_field(ETHANOL, "0050", duplicate_code_fields).replace(
                "\n", "\r\n"
            ),
            add_stock_field(AMINAL, "9223372036854775807", edge_case_fields),
        ],
        "b.sdf": [
            *[add_stock_field(ETHANOL, "50")] * 2,
            add_stock_field(ETHANOL, "7", "> <STOCK_MG>\n900\n\n"),
            *[add_stock_field(METHANE, stock) for stock in zero_or_invalid_stock],
            f"{METHANE}> <stock_mg>\n5\n\n",
        ],
    }
    candidate_smiles = ["OCC", "OCC", "C[C@H](N)O", "C", "CCO.O", "C(", None]
    write_tables(
        tmp_path,
        {
            "candidates": make_table_like(
                tables["candidates"], enumerate(candidate_smiles)
            )
        },
    )
    (tmp_path / "catalogues").mkdir()
    for name, records in records_by_file.items():
        (tmp_path / "catalogues" / name).write_bytes(
            "$$$$\n".join([*records, ""]).encode()
        )

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / "out" / name))

    assert_same_rows(
        loading.candidate_sourcing(spark, str(tmp_path), str(tmp_path / "out")),
        [
            *[(n, 4, "_a.sdf", 2, 50, "A\n1") for n in (0, 1)],
            (2, 1, "_a.sdf", 3, 2**63 - 1, None),
            *[
                (n, n_offers, *[None] * 4)
                for n, n_offers in [(3, 0), (4, 0), (5, None), (6, None)]
            ],
        ],
    )
    fields_df = read_output("data_fields").where(
        "file_name = '_a.sdf' AND record_no = 3 AND field_no > 1"
    )
    assert_same_rows(
        fields_df.select("field_no", "name", "value"),
        [
            (2, "NOTE", "one\n> <ORDER_CODE>\n$$$$ too"),
            (3, None, "v"),
            (4, "EMPTY", ""),
        ],
    )
    output_tables = [
        "order_list",
        "unavailable",
        "rejected_candidates",
        "rejected_records",
    ]
    assert [read_output(name).count() for name in output_tables] == [3, 2, 2, 1]
