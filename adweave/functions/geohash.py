"""Grid cell expressions for 8-character geohashes within the service region.

A cell is represented by its column ``x`` and row ``y`` on a 2^20 by 2^20 grid. Grouping and
neighbour lookups use integer arithmetic; the geohash string is needed only for joins and output.
"""

from adweave.functions.numbers import read_double

# Inclusive bounds of the service region, in degrees.
LONGITUDE_BOUNDS = (73, 135)
LATITUDE_BOUNDS = (3, 54)

# The base-32 alphabets used by the geohash standard and by Spark's conv().
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

_CELLS_PER_SIDE = 1 << 20
_ORIGIN = _CELLS_PER_SIDE // 2
CELL_WIDTH = 360 / _CELLS_PER_SIDE
CELL_HEIGHT = 180 / _CELLS_PER_SIDE


def cell_x(longitude: str) -> str:
    """Return the grid column of a longitude string, or null if invalid or outside the region."""
    return _grid_index(longitude, LONGITUDE_BOUNDS, CELL_WIDTH)


def cell_y(latitude: str) -> str:
    """Return the grid row of a latitude string, or null if invalid or outside the region."""
    return _grid_index(latitude, LATITUDE_BOUNDS, CELL_HEIGHT)


def _grid_index(coordinate: str, bounds: tuple[int, int], cell_size: float) -> str:
    # Divide before adding the origin offset so a coordinate near a cell boundary cannot round across it.
    degrees = read_double(coordinate)
    return (
        f"CASE WHEN {degrees} >= {bounds[0]} AND {degrees} <= {bounds[1]} "
        f"THEN floor({degrees} / {cell_size!r}D) + {_ORIGIN} END"
    )


def encode_geohash(x: str, y: str) -> str:
    """Encode a grid cell as a base-32 geohash by interleaving the bits of ``x`` and ``y``."""
    interleaved = f"2 * {_spread_bits(x)} + {_spread_bits(y)}"
    digits = f"lpad(conv(CAST({interleaved} AS STRING), 10, 32), 8, '0')"
    return f"translate({digits}, '{_BASE32_ALPHABET}', '{GEOHASH_ALPHABET}')"


def _spread_bits(number: str) -> str:
    # Parsing binary digits as base 4 moves bit i to position 2 * i.
    return f"CAST(conv(bin({number}), 4, 10) AS BIGINT)"


def encode_cell_id(x: str, y: str) -> str:
    """Encode a grid cell as an integer ID, which is much cheaper to compute and join on than a geohash."""
    return f"({x} * {_CELLS_PER_SIDE} + {y})"


def geohash_to_cell_id(geohash: str) -> str:
    """Convert an 8-character geohash to its :func:`encode_cell_id` value, or null if invalid."""
    bits = f"lpad(conv(translate({geohash}, '{GEOHASH_ALPHABET}', '{_BASE32_ALPHABET}'), 32, 2), 40, '0')"
    x, y = (
        f"bigint(conv(regexp_replace({bits}, '(.)(.)', '${i}'), 2, 10))" for i in (1, 2)
    )
    return rf"IF({geohash} RLIKE r'^[{GEOHASH_ALPHABET}]{{8}}\z', {encode_cell_id(x, y)}, NULL)"


def center_longitude(x: str) -> str:
    """Return the center longitude of a grid column, in degrees."""
    return f"({x} - {_ORIGIN} + 0.5D) * {CELL_WIDTH!r}D"


def center_latitude(y: str) -> str:
    """Return the center latitude of a grid row, in degrees."""
    return f"({y} - {_ORIGIN} + 0.5D) * {CELL_HEIGHT!r}D"
