"""E-step of the topic model, run on theme lists that are packed once into batches of bounded size.

Each batch dictionary-encodes its themes and receives probabilities for those only, so no task needs the full
vocabulary. A step therefore shuffles one integer per theme occurrence, and one topic vector per batch and theme rather
than per article.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.scratch import materialize

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dirichlet prior: the pseudocount added to each topic's count in an article.
TOPIC_PRIOR = 0.1
_SHARES_PER_BATCH = 1 << 23


@dataclass(frozen=True)
class Batches:
    """Dictionary-encoded theme lists, stored in ``packed`` with one row per ``batch``.

    ``uses`` holds the batch's flattened lists as indices into ``themes``. ``ids`` and ``lengths`` have one entry per
    list, and ``n_copies`` is the number of consecutive lists with each id.
    """

    packed: DataFrame
    n_batches: int

    @classmethod
    def of(cls, lists: DataFrame, n_shares: int) -> "Batches":
        """Pack ``(gkg_record_id, themes, n)`` rows into batches, skipping those with a null id or no themes.

        ``n_shares`` is the number of theme occurrences times the number of topics.
        """
        n_batches = max(
            lists.sparkSession.sparkContext.defaultParallelism,
            ceil(n_shares / _SHARES_PER_BATCH),
        )
        batch = F.pmod(F.hash("gkg_record_id"), n_batches)
        valid_lists = lists.filter(
            F.isnotnull("gkg_record_id") & (F.col("n") > 0)
        ).withColumn("batch", batch)
        schema = (
            f"batch int, ids array<{lists.schema['gkg_record_id'].dataType.simpleString()}>, n_copies array<long>, "
            "lengths array<int>, uses array<int>, themes array<string>"
        )
        packed = (
            valid_lists.repartitionById(n_batches, "batch")
            .groupBy("batch")
            .applyInArrow(_pack_batch, schema)
        )
        return cls(materialize(packed), n_batches)

    def themes(self) -> DataFrame:
        """Return ``(for_batch, place, theme)`` rows. The E-step takes them as ``rated`` once ``chances`` is added."""
        return self.packed.select(
            F.col("batch").alias("for_batch"),
            F.posexplode("themes").alias("place", "theme"),
        )

    def shares_by_theme(self, rated: DataFrame) -> DataFrame:
        """Sum the topic responsibilities (``shares``) per ``theme`` within each batch."""
        return self._step(
            self.packed.drop("ids", "themes"),
            rated,
            _sum_shares_by_theme,
            "theme string, shares array<double>",
        )

    def shares_by_article(self, rated: DataFrame) -> DataFrame:
        """Sum the topic responsibilities (``shares``) over the ``n`` themes of each list."""
        id_type = self.packed.schema["ids"].dataType.elementType.simpleString()
        schema = f"gkg_record_id {id_type}, n int, shares array<double>"
        return self._step(
            self.packed.drop("themes"), rated, _sum_shares_by_article, schema
        )

    def _step(
        self, packed: DataFrame, rated: DataFrame, aggregate_fn: Callable, schema: str
    ) -> DataFrame:
        batches = packed.repartitionById(self.n_batches, "batch").groupBy("batch")
        themes = rated.repartitionById(self.n_batches, "for_batch").groupBy("for_batch")
        return batches.cogroup(themes).applyInArrow(aggregate_fn, schema)


def _pack_batch(lists: pa.Table) -> pa.Table:
    lists = lists.sort_by("gkg_record_id")
    ids = lists["gkg_record_id"].combine_chunks()
    encoded_themes = (
        pc.list_flatten(lists["themes"]).combine_chunks().dictionary_encode()
    )
    columns = {
        "ids": ids,
        "n_copies": ids.value_counts().field("counts"),
        "lengths": lists["n"].combine_chunks(),
        "uses": encoded_themes.indices,
        "themes": encoded_themes.dictionary,
    }
    return pa.table(
        {"batch": lists["batch"][:1]}
        | {name: _to_list_array(arr, len(arr)) for name, arr in columns.items()}
    )


def _compute_responsibilities(batch: pa.Table, rated: pa.Table) -> np.ndarray:
    """Compute responsibilities per theme occurrence: P(theme | topic) times the article's topic weight, normalized."""
    theme_indices, lengths, n_copies = (
        _flatten_to_numpy(batch, name) for name in ("uses", "lengths", "n_copies")
    )
    theme_probs = (
        _flatten_to_numpy(rated.sort_by("place"), "chances").reshape(len(rated), -1).T
    )
    log_likelihoods = _segment_sums(
        _segment_sums(np.log(theme_probs).take(theme_indices, axis=1), lengths),
        n_copies,
    )
    topic_probs = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    topic_probs = (topic_probs / topic_probs.sum(axis=0)).repeat(n_copies, axis=1)
    responsibilities = theme_probs.take(theme_indices, axis=1)
    responsibilities *= (lengths * topic_probs + TOPIC_PRIOR).repeat(lengths, axis=1)
    responsibilities /= responsibilities.sum(axis=0)
    return responsibilities


def _sum_shares_by_theme(batch: pa.Table, rated: pa.Table) -> pa.Table:
    theme_indices = _flatten_to_numpy(batch, "uses")
    sums = np.column_stack(
        [
            np.bincount(theme_indices, weights)
            for weights in _compute_responsibilities(batch, rated)
        ]
    )
    return pa.table(
        {
            "theme": rated["theme"],
            "shares": _to_list_array(
                sums[rated["place"].to_numpy()].ravel(), sums.shape[1]
            ),
        }
    )


def _sum_shares_by_article(batch: pa.Table, rated: pa.Table) -> pa.Table:
    lengths = _flatten_to_numpy(batch, "lengths")
    sums = _segment_sums(_compute_responsibilities(batch, rated), lengths)
    shares = _to_list_array(sums.T.ravel(), len(sums))
    return pa.table(
        {"gkg_record_id": pc.list_flatten(batch["ids"]), "n": lengths, "shares": shares}
    )


def _flatten_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive column segments of the given ``lengths``. Segments must be non-empty."""
    return np.add.reduceat(values, lengths.cumsum() - lengths, axis=1)


def _to_list_array(values: pa.Array | np.ndarray, list_size: int) -> pa.ListArray:
    """Split ``values`` into lists of ``list_size`` elements."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, list_size, dtype=np.int32), values
    )
