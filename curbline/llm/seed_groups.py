"""Select which query terms to score by dense matrix multiplication, and for which seeds.

Dense scoring has a fixed cost per seed-document pair, while a posting list only incurs a cost for
pairs that share the term. Seeds are therefore clustered by vocabulary (such as by language or
domain), and each group gets its own small matrix. These choices never drop a posting.
"""

from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from curbline.llm.arrays import lengths_to_offsets

# A term shared by more than this fraction of all seed-document pairs is cheaper to score by
# matrix multiplication than through its posting list.
_DENSE_FRACTION = 0.01
_SHORT_LIST_SIZE = 8
_MOST_GROUPS = 32
_ROUNDS = 4
_MERGING_COSINE = 0.5


@dataclass(frozen=True)
class SeedGroups:
    """Each seed's 1-based group ID, and the dense terms (``words``) sorted by block (``homes``).

    Block 0 is the global matrix covering all seeds. ``costs`` is the cost of multiplying a document
    by each group's matrix, measured in posting-list entries. ``savings`` is the number of entries
    this avoids for each of the document's terms in that matrix.
    """

    groups: np.ndarray
    words: np.ndarray
    homes: np.ndarray
    savings: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(
        cls,
        seeds: np.ndarray,
        posting_offsets: np.ndarray,
        doc_fractions: np.ndarray,
        num_seeds: int,
    ) -> "SeedGroups":
        """Cluster the seeds, given each term's posting list and relative document frequency."""
        sizes = np.diff(posting_offsets)
        terms = np.flatnonzero(sizes > _SHORT_LIST_SIZE)
        sizes = sizes[terms]
        doc_fractions = doc_fractions[terms]
        sparse_costs = sizes * doc_fractions
        frequent_terms = terms[sparse_costs > _DENSE_FRACTION * num_seeds]
        incidence = np.zeros((len(frequent_terms), num_seeds), np.float32)
        for row, term in zip(incidence, frequent_terms):
            row[seeds[posting_offsets[term] : posting_offsets[term + 1]]] = 1
        groups = _assign_clusters(incidence.T).astype(np.uint8) + 1
        del incidence

        group_sizes = np.bincount(groups)
        posting_groups = groups[seeds]
        group_counts = np.zeros((len(group_sizes), len(terms)), np.uint16)
        for group in np.flatnonzero(group_sizes).tolist():
            group_counts[group] = np.add.reduceat(
                posting_groups == group, posting_offsets[:-1], dtype=np.uint16
            )[terms]
        block_ids = group_counts.argmax(axis=0)
        max_counts = group_counts.max(axis=0)
        # Cap the frequency so a hash collision with a frequent term cannot inflate a rare one.
        group_savings = (
            np.minimum(doc_fractions, sizes / num_seeds)
            * max_counts
            / sizes
            * max_counts
        )
        group_gain = (
            group_savings - _DENSE_FRACTION * group_sizes[block_ids] ** 2 / num_seeds
        )
        global_gain = sparse_costs - _DENSE_FRACTION * num_seeds
        block_ids[global_gain >= group_gain] = 0
        selected = np.flatnonzero(np.maximum(global_gain, group_gain) > 0)
        selected = selected[np.argsort(block_ids[selected], kind="stable")]
        block_ids = block_ids[selected]
        costs = (
            _DENSE_FRACTION
            * group_sizes
            * np.bincount(block_ids, minlength=len(group_sizes))
        )
        return cls(
            groups,
            terms[selected],
            block_ids,
            max_counts[selected] * (block_ids > 0),
            costs,
        )

    def blocks(self) -> list[tuple[slice, slice]]:
        """Return each block's slice of ``words`` and its slice of the seeds sorted by group."""
        term_offsets = np.searchsorted(self.homes, np.arange(len(self.costs) + 1))
        seed_slices = starmap(
            slice, pairwise(lengths_to_offsets(np.bincount(self.groups)[1:]))
        )
        return list(
            zip(
                starmap(slice, pairwise(term_offsets)),
                [slice(None), *seed_slices],
                strict=True,
            )
        )

    def outsiders(
        self, seeds: np.ndarray, posting_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return each dense term's residual posting list: the seeds its block does not cover."""
        posting_lists = (
            seeds[posting_offsets[term] : posting_offsets[term + 1]]
            for term in self.words
        )
        return [
            postings[self.groups[postings] != block_id] if block_id else postings[:0]
            for postings, block_id in zip(posting_lists, self.homes.tolist())
        ]


def _assign_clusters(vectors: np.ndarray) -> np.ndarray:
    """Return each row's cluster label from spherical k-means, merging similar centroids."""
    centroids = vectors[:: len(vectors) // _MOST_GROUPS + 1]
    for _ in range(_ROUNDS):
        centroids = centroids / np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), 1
        )
        merged_ids = (centroids @ centroids.T > _MERGING_COSINE).argmax(axis=1)
        cluster_ids, labels = np.unique(
            merged_ids[(vectors @ centroids.T).argmax(axis=1)], return_inverse=True
        )
        centroids = np.eye(len(cluster_ids), dtype=np.float32)[:, labels] @ vectors
    return labels
