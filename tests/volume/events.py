"""Synthetic events and catalog rows for tests, one row per input ``id``."""

from playmart.schema import STAGING_EVENTS, STAGING_SONGS


def _populate_columns(ids_df, table, exprs):
    return ids_df.selectExpr(
        *(
            f"{dtype}({exprs.get(name, 'id')}) AS {name}"
            for name, dtype in table.columns.items()
        )
    )


def events(ids_df, **exprs):
    """Generate plays for one artist. Other columns use their SQL in ``exprs``, or else the id."""
    return _populate_columns(
        ids_df, STAGING_EVENTS, {"artist": "'Alder'", "page": "'Play'"} | exprs
    )


def catalog(ids_df):
    """Generate songs for the artist used by ``events``, with all other columns set to the id."""
    return _populate_columns(ids_df, STAGING_SONGS, {"artist_name": "'Alder'"})
