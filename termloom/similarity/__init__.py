"""Cosine similarity search over unit document vectors (``doc, term, weight`` rows).

Because of common terms, comparing all documents that share a term would compare nearly every
pair. The following steps prune the search without losing recall (based on Bayardo et al., 2007,
and Anastasiu and Karypis, 2014):

1. Duplicates are collapsed into one vector and expanded again only in the result.
2. Terms are ordered from common to rare. An entry's *prefix norm* (``reach``) is the norm of its
   vector up to and including that term. By Cauchy-Schwarz, the shared terms whose prefix norms
   multiply to less than some ``bound`` contribute less than ``bound`` to the cosine, so they are
   never joined. Common terms have low weights and come first, so they are pruned entirely.
3. The remaining shared terms are joined and summed. A pair can meet a threshold only if this
   *partial dot product* (``evidence``) is at least the threshold minus the bound.
4. The remaining candidate pairs are verified by computing their exact cosine over all terms, in
   the task that generated them.

In a *dense cluster* of near-duplicates, every pair is similar. Clustering and nearest-neighbour
search do not need those pairs, so they detect dense clusters first and never enumerate their pairs.

Even with pruning, exact search is quadratic in the corpus size. Nearest-neighbour search may be
approximate, so it first tries the linear-time search in ``champions``.
"""
