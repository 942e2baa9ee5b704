"""Pack hashes, addresses and token ids as binary to reduce shuffle size.

These ids make up most of a fill row, and Spark's default shuffle codec cannot compress random digits. Packing two
digits per byte halves their size. An id in any other format is stored verbatim after a zero byte. The encoding is
therefore lossless, and packed ids are equal if and only if the original strings are. They are safe to use as join
and grouping keys, but do not preserve sort order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_PREFIXES = {
    **dict.fromkeys(
        ("transaction_hash", "order_hash", "maker", "taker", "condition_id"), "0x"
    ),
    "token_id": "",
}
ID_COLUMNS = frozenset(_PREFIXES)

# A leading sentinel 1 distinguishes the id's own leading zeros from the zero that pads an odd number of digits.
_PACK_SQL = r"""if({name} rlike r'\A{prefix}[0-9a-f]*\z',
    unhex(concat('1', substr({name}, length('{prefix}') + 1))), concat(X'00', cast({name} as binary)))"""
_UNPACK_SQL = """if(substr({name}, 1, 1) = X'00',
    cast(substr({name}, 2) as string), concat('{prefix}', lower(substr(trim(leading '0' from hex({name})), 2))))"""


def packed(rows: DataFrame) -> DataFrame:
    """Pack any id columns in `rows` as binary. Apply id filters first so they can be pushed down to the scan."""
    return _convert_id_columns(rows, "string", _PACK_SQL)


def unpack_ids(rows: DataFrame) -> DataFrame:
    """Convert the packed id columns in `rows` back to strings."""
    return _convert_id_columns(rows, "binary", _UNPACK_SQL)


def _convert_id_columns(rows: DataFrame, source_dtype: str, template: str) -> DataFrame:
    id_columns = [
        name
        for name, dtype in rows.dtypes
        if name in _PREFIXES and dtype == source_dtype
    ]
    return rows.withColumns(
        {
            name: expr(template.format(name=name, prefix=_PREFIXES[name]))
            for name in id_columns
        }
    )
