"""Element symbols, atomic weights, valences and bond type codes."""

from enum import IntEnum

import numpy as np

# Average atomic weights, in order of atomic number.
_PERIODIC_TABLE = """
H 1.008  He 4.003  Li 6.941  Be 9.012  B 10.812  C 12.011  N 14.007  O 15.999  F 18.998
Ne 20.180  Na 22.990  Mg 24.305  Al 26.982  Si 28.086  P 30.974  S 32.067  Cl 35.453  Ar 39.948
K 39.098  Ca 40.078  Sc 44.956  Ti 47.867  V 50.942  Cr 51.996  Mn 54.938  Fe 55.845  Co 58.933
Ni 58.693  Cu 63.546  Zn 65.390  Ga 69.723  Ge 72.610  As 74.922  Se 78.960  Br 79.904  Kr 83.800
Rb 85.468  Sr 87.620  Y 88.906  Zr 91.224  Nb 92.906  Mo 95.940  Tc 98.000  Ru 101.070
Rh 102.906  Pd 106.420  Ag 107.868  Cd 112.412  In 114.818  Sn 118.711  Sb 121.760  Te 127.600
I 126.904  Xe 131.290  Cs 132.905  Ba 137.328  La 138.906  Ce 140.116  Pr 140.908  Nd 144.240
Pm 145.000  Sm 150.360  Eu 151.964  Gd 157.250  Tb 158.925  Dy 162.500  Ho 164.930  Er 167.260
Tm 168.934  Yb 173.040  Lu 174.967  Hf 178.490  Ta 180.948  W 183.840  Re 186.207  Os 190.230
Ir 192.217  Pt 195.078  Au 196.967  Hg 200.590  Tl 204.383  Pb 207.200  Bi 208.980  Po 209.000
At 210.000  Rn 222.000  Fr 223.000  Ra 226.000  Ac 227.000  Th 232.038  Pa 231.036  U 238.029
""".split()

SYMBOLS = _PERIODIC_TABLE[::2]
MILLIDALTONS = [round(float(weight) * 1000) for weight in _PERIODIC_TABLE[1::2]]
ATOMIC_NUMBER = {symbol: number for number, symbol in enumerate(SYMBOLS, 1)}

H, C, N, O, P, S = (ATOMIC_NUMBER[symbol] for symbol in "HCNOPS")
HALOGENS = tuple(ATOMIC_NUMBER[symbol] for symbol in ("F", "Cl", "Br", "I"))

SINGLE, DOUBLE, TRIPLE, AROMATIC = 1, 2, 3, 4
BOND_TYPES = {
    "single": SINGLE,
    "double": DOUBLE,
    "triple": TRIPLE,
    "aromatic": AROMATIC,
}
# Bond length (1 / bond order) in sixths, indexed by bond type.
BOND_LENGTH_SIXTHS = (0, 6, 3, 2, 4)
# Two atoms are treated as equivalent if their distances to this many nearest atoms are equal.
MAX_NEAREST_ATOMS = 100


class AtomAction(IntEnum):
    """How an atom is handled when a fragment of its molecule is serialized."""

    DROPPED = 0
    KEPT = 1
    NEUTRALISED = 2  # kept, with hydrogens added or removed to cancel its charge
    STUB = 3  # written as * to mark the fragment's attachment point


# Valences of the uncharged non-metals. A metal may have any valence up to eight.
_VALENCES = {
    "He Ne Ar Kr Xe Rn": (0,),
    "H F Cl Br I": (1,),
    "O": (2,),
    "B N": (3,),
    "C Si Ge": (4,),
    "P As": (3, 5),
    "S Se Te": (2, 4, 6),
}
_MAX_VALENCE = 8


def _build_valence_lookup(symbol: str) -> list[int]:
    matches = (
        allowed for symbols, allowed in _VALENCES.items() if symbol in symbols.split()
    )
    allowed = next(matches, range(_MAX_VALENCE + 1))
    return [
        next((v for v in allowed if v >= min_valence), -1)
        for min_valence in range(_MAX_VALENCE + 2)
    ]


VALENCE_LOOKUP = np.array([_build_valence_lookup(symbol) for symbol in ["", *SYMBOLS]])


def lowest_allowed_valence(element, charge, min_valence):
    """Return the lowest allowed valence >= ``min_valence`` (bond orders plus hydrogens), or -1.

    Ions use the valences of their isoelectronic element. Accepts scalars or arrays.
    """
    isoelectronic = np.clip(element - charge, 0, len(SYMBOLS))
    return VALENCE_LOOKUP[isoelectronic, np.minimum(min_valence, _MAX_VALENCE + 1)]
