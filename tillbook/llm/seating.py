"""Gibbs sampling of table counts in the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on a seating arrangement only through the number of tables per dish. Given the rest of the model,
the `c` customers of a dish occupy `t` tables with probability proportional to S(c, t) * weight ** t, where S is the
generalised Stirling number that sums over all such arrangements (Teh 2006) and `weight` is the unnormalised
probability of opening a new table.
"""

import numpy as np

MAX_ENUMERATED_CUSTOMERS = 256


def sample_table_counts(
    customer_counts: np.ndarray,
    weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
    max_exact_count: int | None = MAX_ENUMERATED_CUSTOMERS,
) -> np.ndarray:
    """Resample the number of tables for each dish, given its customer count.

    Sampling is exact for up to `max_exact_count` customers (always, if None) and takes time quadratic in the count.
    Larger counts use a constant-time binomial approximation around the saddle-point mean.
    """
    max_count = int(customer_counts.max(initial=1))
    exact_limit = (
        max_count if max_exact_count is None else min(max_exact_count, max_count)
    )
    table_counts = np.minimum(customer_counts, 1)
    is_large = customer_counts > exact_limit
    n_trials = customer_counts[is_large] - 1
    table_counts[is_large] += rng.binomial(
        n_trials,
        np.minimum(
            _expected_table_counts(n_trials, weight[is_large], discount) / n_trials, 1
        ),
    )

    sizes = np.minimum(customer_counts, exact_limit + 1).astype(
        np.min_scalar_type(exact_limit + 1)
    )
    size_order = np.argsort(sizes, kind="stable")
    bounds = np.searchsorted(sizes[size_order], np.arange(exact_limit + 2))
    log_stirling = np.zeros(1)
    for size in range(2, exact_limit + 1):
        # Stirling number recurrence: the next customer either opens a new table or joins an existing one.
        log_join_term = log_stirling + np.log(size - 1 - discount * np.arange(1, size))
        log_stirling = np.logaddexp(
            np.append(-np.inf, log_stirling), np.append(log_join_term, -np.inf)
        )
        if len(dishes := size_order[bounds[size] : bounds[size + 1]]):
            log_weights = log_stirling[:, None] + np.arange(size)[:, None] * np.log(
                weight[dishes]
            )
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[dishes] += (
                cum_weights < cum_weights[-1] * rng.random(len(dishes))
            ).sum(axis=0)
    return table_counts


def _expected_table_counts(
    customer_counts: np.ndarray, weight: np.ndarray, discount: float
) -> np.ndarray:
    """Return the saddle-point approximation of the mean table counts.

    Solves customer_counts = weight * (1 - x) * x ** (discount - 1) for x by bisection on log(x).
    """
    low = np.full(len(customer_counts), -700.0)
    high = np.zeros(len(customer_counts))
    for _ in range(60):
        mid = (low + high) / 2
        is_below_root = (
            np.log(weight * -np.expm1(mid) / customer_counts) + (discount - 1) * mid > 0
        )
        low = np.where(is_below_root, mid, low)
        high = np.where(is_below_root, high, mid)
    return weight / discount * -np.expm1(discount * low)
