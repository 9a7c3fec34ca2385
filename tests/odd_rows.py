"""Edge-case test inputs. All are synthetic, and the malformed ones are intentionally invalid."""

ASPIRIN = "CC(=O)Oc1ccccc1C(=O)O"
CAFFEINE = "CN1C=NC2=C1C(=O)N(C(=O)N2C)C"
IBUPROFEN = "CC(C)Cc1ccc(cc1)[C@@H](C)C(=O)O"
PARACETAMOL = "CC(=O)Nc1ccc(O)cc1"

# Each list holds equivalent SMILES for one structure, and no two lists hold the same structure.
EQUIVALENT_SMILES = [
    [
        "CCO",
        "OCC",
        " CCO\tethanol",
        "C(O)C",
        "[H]OC([H])([H])C",
        "[CH3][CH2][OH]",
        "C1C.O1",
    ],
    ["c1ccccc1", "C1=CC=CC=C1", "C=1C=CC=CC=1", "c%10ccccc%10", "[cH]1ccccc1"],
    ["[Na+].[Cl-]", "[Cl-].[Na+]"],
    ["O=c1cccc[nH]1", "O=C1C=CC=CN1", "[H]n1ccccc1=O"],
    ["Oc1ccccn1"],
    ["c1ccc2ccccc2c1", "C1=CC=C2C=CC=CC2=C1", "C1=CC2=C(C=C1)C=CC=C2"],
    ["c1ccc2cccc2cc1", "C1=CC2=CC=CC=CC2=C1"],
    ["c1ccccc1c1ccccc1", "c1ccccc1-c2ccccc2"],
    [CAFFEINE, "Cn1c(=O)c2c(ncn2C)n(C)c1=O"],
    ["C[C@H](N)O", "C[C@@H](O)N", "[C@@H](C)(N)O", "C[C@]([H])(N)O"],
    ["C[C@@H](N)O", "O[C@H](N)C"],
    ["CC(N)O"],
    ["C[C@H](C)O", "C[C@@H](C)O"],
    ["CC(C)O"],
    ["C[C@H](O)[C@H](O)C", "O[C@@H](C)[C@@H](C)O", "C[C@@H](O)[C@@H](O)C"],
    ["C[C@H](O)[C@@H](O)C"],
    ["C[C@@H](O)[C@H](O)C"],
    ["C[C@H]1CC[C@H](C)CC1", "C[C@@H]1CC[C@@H](C)CC1"],
    ["C[C@H]1CC[C@@H](C)CC1", "C[C@@H]1CC[C@H](C)CC1"],
    ["F/C=C/F", r"F\C=C\F", r"C(\F)=C/F", r"[H]/C(F)=C\F", "F/C=C/1.F1"],
    [r"F/C=C\F", "C(/F)=C/F"],
    ["FC=CF", "F/C=CF"],
    ["C1CCC/C=C/CC1", "C1CCCC=CCC1"],
    [r"C/C=C/C=C\C", r"C/C=C\C=C\C"],
    ["[H]/N=C(/C)CC", r"CC/C(C)=N\[H]"],
    ["N=C(C)CC"],
    ["C/C=C(/C)C=CC(/C)=C/C"],
    ["C/C=C(/[H])C=CC(/[H])=C/C"],
    ["[13CH3]CO"],
    ["C1CC1.C1CCCCC1", "C1CCCCC1.C1CC1"],
    ["C1CC1CC1CCC(CC2CC2)CC1", "C1CC(CC2CC2)CCC1CC1CC1"],
    ["C1C2CC3CC1CC(C2)C3", "C12CC3CC(C1)CC(C3)C2"],
    ["C12C3C4C1C5C2C3C45", "C12C3C4C1C1C4C3C21"],
    ["C12C3C1C4C5C2C3C45"],
]

OTHER_STRUCTURES = [
    *[
        ASPIRIN,
        IBUPROFEN,
        PARACETAMOL,
        "C",
        "O",
        "N",
        "[NH4+].[Cl-]",
        "[Li+].[OH-]",
        "OB(O)C",
    ],
    *[
        "FS(F)(F)(F)(F)F",
        "OS(=O)(=O)O",
        "CS(C)=O",
        "OP(O)(=O)C",
        "C[N+](=O)[O-]",
        "CN=[N+]=[N-]",
    ],
    *[
        "C1CO1",
        "C1CN1",
        "CN1CC1",
        "N#CC#CC=C=C",
        "CC(C)(C)CC(F)(F)F",
        "ClC(Cl)(Cl)CCBr",
    ],
    *[
        "O=C1CCCCC1",
        "CC(C)=C1CCC1",
        "O=C(c1ccccc1)C1CC1",
        "C1CC2CCC1CC2",
        "C1CCC2(C1)CCCC2",
    ],
    *["CC(=S)NC", "C=CC(=O)OC=C", "NC(=N)NCC(=O)[O-]", "CCP(=O)(O)NC"],
    *[
        "O=c1cc1",
        "O=C1C=CC(=O)C=C1",
        "C[n+]1ccccc1",
        "c1cn2ccccc2n1",
        "c1cc2ccc3cccc4ccc(c1)c2c34",
    ],
    *[
        "C1CCCCCCCCCCC1",
        "c1cc2ccc1CCc1ccc(cc1)CC2",
        "OCC" * 45,
        "CC(=O)NC(=O)NC",
        "CC(=N)N",
    ],
]

INVALID_SMILES = [
    *[
        None,
        "",
        " \t",
        "N/A",
        "see drawing",
        "SMILES",
        "構造なし",
        "C＝C",
        "C\u200bC",
        "cco",
        "CCo",
    ],
    *[
        "C(",
        "C)",
        "C()",
        "C((C))",
        "(C)C",
        "C(=)C",
        "C=",
        "=C",
        "C==C",
        "C.",
        ".C",
        "C..C",
        "C.=C",
    ],
    *[
        "C1CC",
        "C11",
        "C1C1",
        "C=1CC#1",
        "C%1CC%1",
        "1CC1",
        "[C",
        "C]",
        "[]",
        "[Zz]",
        "Xx",
        "[R1]C",
    ],
    *[
        "C(C)(C)(C)(C)C",
        "O=O=O",
        "FF(F)",
        "CN(=O)=O",
        "[CH5]",
        "C[H]C",
        "C[Cl-]",
        "C[Na+]",
    ],
    *["c1cccc1", "c1ccnc1", "cc", "Cc", "c1ccccc1c"],
]


def make_sdf_record(
    title: str, symbols: str, bonds: list[tuple], *extra_lines: str, codes: str = ""
) -> str:
    """Build a V2000 SDF record. ``codes`` holds one charge code digit per atom."""
    atoms = zip(symbols.split(), codes.ljust(len(symbols.split()), "0"))
    counts_line = (
        f"{len(symbols.split()):3}{len(bonds):3}  0  0  0  0  0  0  0  0999 V2000"
    )
    lines = [title, "  made up", "", counts_line]
    lines += [f"{'    0.0000' * 3} {symbol:<3} 0  {code}" for symbol, code in atoms]
    lines += [f"{a:3}{b:3}{order:3}  0" for a, b, order in bonds]
    return "\n".join([*lines, *extra_lines, "M  END", ""])


_CHAIN_BONDS = [(1, 2, 1), (2, 3, 1)]
_RING_BONDS = [(6, 1, 1), (3, 4, 2), (1, 2, 2), (5, 4, 1), (2, 3, 1), (5, 6, 2)]

SDF_RECORDS = [
    make_sdf_record("", "C C O", _CHAIN_BONDS),
    make_sdf_record("ethanol", "O C C", _CHAIN_BONDS)
    + "> <PRICE>\nband $$$$\n$$$$ and more\n\n",
    make_sdf_record("línea", "C C O H", [*_CHAIN_BONDS, (3, 4, 1)]).replace(
        "\n", "\r\n"
    ),
    make_sdf_record("", "C C C C C N", _RING_BONDS),
    make_sdf_record("cut off", "C C O", _CHAIN_BONDS).partition(" O ")[0] + "\n",
    make_sdf_record("$$$$ in the title", "C C N", _CHAIN_BONDS, codes="003"),
    make_sdf_record(
        "listed charge wins", "N C O", _CHAIN_BONDS, "M  CHG  1   3  -1", codes="300"
    ),
    make_sdf_record("labelled", "C C F", _CHAIN_BONDS, "M  ISO  2   1  13   3  18"),
    make_sdf_record("short lines", "C O", [(1, 2, 2)]).replace("   0  0\n", "\n"),
    make_sdf_record("salt", "Na Cl", [], codes="35"),
    make_sdf_record("no atoms", "", []),
    "",
    make_sdf_record("bad counts", "C", []).replace("  1  0  0", " ?? ??  0", 1),
    make_sdf_record("absent atom", "C C", _CHAIN_BONDS),
    make_sdf_record("no element", "C Zz", [(1, 2, 1)]),
    make_sdf_record("twice bonded", "C C", [(1, 2, 1), (2, 1, 1)]),
    make_sdf_record("last", "C F", [(1, 2, 1)]),
    make_sdf_record("valence", "C F", [(1, 2, 2)]),
]

SMILES_FILE_LINES = [
    "SMILES\tName",
    "CCO\tethanol",
    "C1CC\tbroken",
    "c1ccccc1",
    "",
    "CC(=O)O\tacid\textra",
    "CCN\t",
    "\t CCC\t padded \tx\r",
    "CCCl\t\tno name",
    "CCBr name after a space",
    "CCI\tone\rline",
    "CCS\tnaïve 名前",
    "CCO\tethanol",
    "",
]
