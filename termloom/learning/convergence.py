"""Convergence warnings for the iterative learning algorithms."""

from __future__ import annotations

import warnings


class NotConvergedWarning(RuntimeWarning):
    """The last iterate was returned without converging. A warnings filter can make this an error."""


def warn_not_converged(subject: str, iterations: int) -> None:
    warnings.warn(
        f"{subject} had not settled after {iterations} iterations",
        NotConvergedWarning,
        3,
    )
