"""Column functions for diffing and merging text. Text is split on line feeds, and null text has no lines."""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratalog.functions import alignment

# Pickle the alignment module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(alignment)


def lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def compute_patch(old_col: str, new_col: str) -> Column:
    """Return a minimal diff as a struct of `removed_at` and `added_at` line numbers.

    Only texts that need aligning are sent to the pandas UDF. Equal texts and pairs with a null side are handled
    with native expressions.
    """

    @F.pandas_udf("removed_at array<int>, added_at array<int>")
    def shortest_patch(old_texts: pd.Series, new_texts: pd.Series) -> pd.DataFrame:
        patches = map(alignment.shortest_patch, old_texts.dropna(), new_texts.dropna())
        patches_pdf = pd.DataFrame(
            list(patches), old_texts.dropna().index, ["removed_at", "added_at"], object
        )
        return patches_pdf.reindex(old_texts.index).where(
            old_texts.notna(), None, axis=0
        )

    def all_lines_if_changed(text_col: str) -> Column:
        line_numbers = F.sequence(F.lit(1), F.size(lines(text_col)))
        return F.when(
            F.isnotnull(text_col) & ~F.equal_null(old_col, new_col), line_numbers
        ).otherwise(F.array())

    is_modified = F.col(old_col) != F.col(new_col)
    udf_patch = shortest_patch(
        F.when(is_modified, F.col(old_col)), F.when(is_modified, F.col(new_col))
    )
    return F.when(is_modified, udf_patch).otherwise(
        F.struct(
            all_lines_if_changed(old_col).alias("removed_at"),
            all_lines_if_changed(new_col).alias("added_at"),
        )
    )


def patch_size_sql(patch_col: str) -> list[str]:
    """Return SQL expressions for a patch's `n_removed` and `n_added` line counts."""
    return [
        f"bigint(size({patch_col}.{side}_at)) AS n_{side}"
        for side in ("removed", "added")
    ]


def merged(base: Column | str, ours: Column | str, theirs: Column | str) -> Column:
    """Return a three-way merge as a struct of the merged `text` and the start and end lines of its conflicts."""

    @F.pandas_udf("text string, starts array<int>, ends array<int>")
    def merge_texts(
        base_texts: pd.Series, our_texts: pd.Series, their_texts: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(alignment.merge_texts, base_texts, our_texts, their_texts),
            columns=["text", "starts", "ends"],
        )

    return merge_texts(base, ours, theirs)
