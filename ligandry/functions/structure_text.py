"""Text parsing for SMILES lines and V2000 records: fields, token order and fixed-width columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ligandry.functions.sql import let_many

_WHITESPACE = r"[ \t\r\n]"
_BRACKET_ATOM = (
    r"\[\d{0,3}[A-Za-z][a-z]?@{0,2}(?:H\d?)?(?:\+\+|--|[+-]\d{0,2})?(?::\d+)?\]"
)
_ATOM = rf"(?:Cl|Br|[BCNOPSFIbcnops]|{_BRACKET_ATOM})"
_RING_LABEL = r"\d|%\d\d"
_LONG_RING_LABEL = r"%\([1-9]\d{2,5}\)"

# Three free-text header lines, followed by all lines through the "M  END" terminator.
_STRUCTURE_BLOCK = r"\A(?:[^\n]*+\n){3}(?:(?!M  END)[^\n]*+\n)*+M  END[^\n]*+\n?"
_DATA_FIELD = r"(?md)^>[^\n]*+(?:\n[^\n]++)*+"

# Formal charges for V2000 charge codes 0 to 7. Code 4 marks a radical.
_CHARGES_BY_CODE = "array(0, 3, 2, 1, 0, -1, -2, -3)"


def is_blank(text: str) -> str:
    return rf"coalesce({text}, '') RLIKE r'^{_WHITESPACE}*+\z'"


def extract_smiles(text: str, long_labels: bool = False) -> str:
    """Return the first word of the text if it is a valid SMILES token sequence, otherwise ''.

    ``long_labels`` also accepts non-standard ring labels such as ``%(100)``.
    """
    label_pattern = f"{_RING_LABEL}|{_LONG_RING_LABEL}" if long_labels else _RING_LABEL
    smiles_pattern = (
        rf"{_ATOM}(?:\(?[-=#/\\.]?{_ATOM}|[-=#/\\]?(?:{label_pattern})|\))*+"
    )
    return rf"coalesce(regexp_extract({text}, r'^{_WHITESPACE}*+({smiles_pattern})(?:{_WHITESPACE}|\z)', 1), '')"


def join_fragments(left: str, right: str) -> str:
    """Join two canonical SMILES fragments with a single bond at their ``*`` attachment points.

    The bond is written with ring label 0, which the canonical SMILES never use.
    """

    def label_attachment(fragment: str) -> str:
        return rf"regexp_replace({fragment}, r'^\*({_ATOM})|\(\*\)|\*', '$1-0')"

    return f"concat({label_attachment(left)}, '.', {label_attachment(right)})"


def line_field(line: str, index: int) -> str:
    """Return a tab-separated field of a trimmed line (0: SMILES, 1: name), or null if missing."""
    return rf"get(split(btrim({line}, ' \t\r'), '\t', 3), {index})"


def record_title(record: str) -> str:
    return rf"regexp_replace(substring_index({record}, '\n', 1), r'\r\z', '')"


def strip_data_fields(record: str) -> str:
    """Return a record's structure block, or the whole record if the terminator is missing."""
    return f"coalesce(regexp_substr({record}, r'{_STRUCTURE_BLOCK}'), {record})"


def data_fields(record: str) -> str:
    """Parse the ``name`` and ``value`` of each data field after the structure block, in order.

    A line starting with ``>`` begins a field and gives its name in angle brackets; without them the
    name is null. The value consists of the following lines up to an empty line, joined by LF.
    """
    data_block = (
        rf"replace(regexp_replace({record}, r'{_STRUCTURE_BLOCK}', ''), '\r\n', '\n')"
    )
    name = r"get(regexp_extract_all(field, r'\A[^<\n]*+<([^>\n]*+)>', 1), 0)"
    value = r"coalesce(get(split(field, '\n', 2), 1), '')"
    return f"""transform(regexp_extract_all({data_block}, r'{_DATA_FIELD}', 0),
        field -> named_struct('name', {name}, 'value', {value}))"""


def parse_connection_table(record: str) -> Column:
    """Parse the atom and bond blocks of a V2000 record into a struct of parallel arrays.

    The struct has fields ``error`` and ``columns``. The latter holds ``symbols``, ``charges`` and
    ``isotopes`` per atom, and ``firsts``, ``seconds`` and ``types`` per bond. Atom indices are
    zero-based.
    """

    def parse_int(line: str, column: int) -> str:
        return f"try_cast(substr({line}, {column}, 3) AS INT)"

    def parse_property_pairs(tag: str) -> str:
        return rf"""transform(
            flatten(transform(
                filter(lines, (line, i) -> i > 3 AND startswith(line, 'M  {tag}')),
                line -> slice(
                    regexp_extract_all(substr(line, 10), r'\b\d{{1,3}} +-?\d{{1,3}}\b', 0),
                    1, greatest({parse_int("line", 7)}, 0)))),
            pair -> named_struct(
                'atom', int(substring_index(pair, ' ', 1)) - 1,
                'value', int(substring_index(pair, ' ', -1))))"""

    def get_atom_property(pairs: str) -> str:
        return f"aggregate({pairs}, 0, (value, pair) -> IF(pair.atom = i, pair.value, value))"

    # Blank the three free-text header lines so that they cannot be mistaken for the terminator.
    without_header = rf"regexp_replace({record}, r'\A(?:[^\n]*+\n){{3}}', '\n\n\n')"
    lines = (
        r"split(substring_index(replace(headless, '\r\n', '\n'), '\nM  END', 1), '\n')"
    )
    counts = f"""named_struct(
        'atoms', {parse_int("get(lines, 3)", 1)}, 'bonds', {parse_int("get(lines, 3)", 4)})"""
    blocks = f"""named_struct(
        'atoms', slice(lines, 5, greatest(n.atoms, 0)),
        'bonds', transform(
            slice(lines, 5 + greatest(n.atoms, 0), greatest(n.bonds, 0)),
            line -> named_struct(
                'first', coalesce({parse_int("line", 1)}, 0) - 1,
                'second', coalesce({parse_int("line", 4)}, 0) - 1,
                'type', coalesce({parse_int("line", 7)}, 0))),
        'lists_charges', exists(slice(lines, 5, size(lines)), line -> startswith(line, 'M  CHG')),
        'charges', {parse_property_pairs("CHG")},
        'isotopes', {parse_property_pairs("ISO")})"""
    error = rf"""CASE
        WHEN contains(get(lines, 3), 'V3000') THEN 'V3000 records are not supported'
        WHEN NOT coalesce(n.atoms >= 0 AND n.bonds >= 0, false) THEN 'unreadable counts line'
        WHEN n.atoms = 0 THEN 'no atoms'
        WHEN size(lines) < 4 + n.atoms + n.bonds OR NOT contains(headless, '\nM  END')
            THEN 'the record is cut off'
        WHEN exists(block.bonds, b -> least(b.first, b.second) < 0
                OR greatest(b.first, b.second) >= n.atoms) THEN 'a bond to an absent atom'
        WHEN exists(block.bonds, b -> b.type < 1 OR b.type > 4) THEN 'an unknown bond order'
        WHEN exists(block.charges, p -> p.atom < 0 OR p.atom >= n.atoms OR abs(p.value) > 15)
            OR exists(block.isotopes, p -> p.atom < 0 OR p.atom >= n.atoms OR p.value < 0)
            THEN 'an impossible charge or isotope entry'
        END"""
    columns = f"""named_struct(
        'symbols', transform(block.atoms, line -> trim(substr(line, 32, 3))),
        'charges', transform(block.atoms, (line, i) -> IF(
            block.lists_charges,
            {get_atom_property("block.charges")},
            coalesce(get({_CHARGES_BY_CODE}, {parse_int("line", 37)}), 0))),
        'isotopes', transform(block.atoms, (line, i) -> {get_atom_property("block.isotopes")}),
        'firsts', block.bonds.first,
        'seconds', block.bonds.second,
        'types', block.bonds.type)"""
    table = f"named_struct('error', {error}, 'columns', {columns})"
    return F.expr(
        let_many(
            headless=without_header, lines=lines, n=counts, block=blocks, body=table
        )
    )
