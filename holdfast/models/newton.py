"""Newton's method for logistic regression, vectorised over a batch of independent models.

The objective is the summed log loss plus an L2 penalty of half the squared weights; the intercept
(the first coefficient) is not penalised. The data enters only through :func:`loss_terms`, whose results
are additive over rows, so the same solver supports both single-task and distributed training.
"""

from collections.abc import Callable

import numpy as np

# Convergence is quadratic, so after a step this small the remaining error is negligible.
_STEP_TOLERANCE = 1e-7
_ROUNDING_TOLERANCE = 1e-10


def term_count(num_coefs: int) -> int:
    """Return the length of the :func:`loss_terms` vector for ``num_coefs`` coefficients."""
    return 1 + num_coefs + num_coefs * num_coefs


def loss_terms(
    features: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Compute the log loss, gradient and Hessian for a batch of rows as one flat vector."""
    design = np.column_stack([np.ones(len(features)), features])
    log_odds = design @ coefficients
    softplus = np.logaddexp(0.0, log_odds)
    gradient = design.T @ (np.exp(log_odds - softplus) - labels)
    hessian = (design.T * np.exp(log_odds - 2 * softplus)) @ design
    return np.concatenate(
        [[np.sum(softplus - labels * log_odds)], gradient, hessian.ravel()]
    )


def minimise(
    aggregate_terms: Callable[[np.ndarray], np.ndarray],
    num_models: int,
    num_coefs: int,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the objective and return each model's coefficients and convergence flag.

    ``aggregate_terms`` maps one row of coefficients per model to one row of summed loss terms per model;
    each call makes one pass over the data. A step that increases a model's objective is halved.
    """
    penalty_mask = np.arange(num_coefs) > 0
    coefs = np.zeros((num_models, num_coefs))
    step = np.zeros((num_models, num_coefs))
    best_objective = np.full(num_models, np.inf)
    converged = np.zeros(num_models, dtype=bool)
    for _ in range(max_iterations):
        trial_coefs = coefs - step
        terms = aggregate_terms(trial_coefs)
        penalised_coefs = trial_coefs * penalty_mask
        objective = terms[:, 0] + (penalised_coefs**2).sum(axis=1) / 2
        improved = ~converged & (
            objective <= best_objective * (1 + _ROUNDING_TOLERANCE)
        )
        step[~improved & ~converged] /= 2

        gradient = terms[improved, 1 : num_coefs + 1] + penalised_coefs[improved]
        hessian = terms[improved, num_coefs + 1 :].reshape(
            -1, num_coefs, num_coefs
        ) + np.diag(penalty_mask)
        # Inflate the diagonal so that a very large constant feature cannot make the Hessian numerically singular.
        hessian *= 1 + _ROUNDING_TOLERANCE * np.eye(num_coefs)
        coefs[improved], best_objective[improved] = (
            trial_coefs[improved],
            objective[improved],
        )
        step[improved] = np.linalg.solve(hessian, gradient[..., None])[..., 0]
        converged |= improved & (np.abs(step).max(axis=1) < _STEP_TOLERANCE)
        if converged.all():
            break
    return np.where(converged[:, None], coefs - step, coefs), converged
