"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Conditioned on all other variables, the ``c`` customers of a dish occupy ``t`` tables with probability
proportional to ``S(c, t) * weight ** t``. ``S`` is the generalised Stirling number, which sums over all
seating arrangements with ``t`` tables, so one draw resamples all customers (Buntine and Hutter, 2010).
"""

import numpy as np

_TABULATED_BITS = 8
_BISECTIONS = 32


class TableSampler:
    def __init__(self, discount: float):
        self.discount = discount
        size = (1 << _TABULATED_BITS) + 1
        self.log_stirling = np.full((size, size), -np.inf, np.float32)
        self.log_stirling[1, 1] = 0
        row = np.zeros(1)
        for n_customers in range(1, size - 1):
            existing_table_terms = row + np.log(
                n_customers - discount * np.arange(1, n_customers + 1)
            )
            row = np.logaddexp(
                np.append(existing_table_terms, -np.inf), np.append(-np.inf, row)
            )
            self.log_stirling[n_customers + 1, 1 : n_customers + 2] = row

    def draw(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count for each dish. ``weights`` holds each dish's weight for opening a new table."""
        tables = np.ones(len(customers), np.int64)
        multi_customer_dishes = np.flatnonzero(customers > 1)
        bits = np.ceil(np.log2(customers[multi_customer_dishes]))
        for width in range(1, _TABULATED_BITS + 1):
            dishes = multi_customer_dishes[bits == width]
            for batch in np.array_split(dishes, (len(dishes) << width >> 20) + 1):
                tables[batch] = self._tabulated(
                    customers[batch], weights[batch], 1 << width, rng
                )
        high_count_dishes = multi_customer_dishes[bits > _TABULATED_BITS]
        tables[high_count_dishes] = self._crowded(
            customers[high_count_dishes], weights[high_count_dishes], rng
        )
        return tables

    def _tabulated(
        self,
        customers: np.ndarray,
        weights: np.ndarray,
        max_tables: int,
        rng: np.random.Generator,
    ):
        counts = np.arange(1, max_tables + 1, dtype=np.float32)[:, None]
        log_odds = self.log_stirling.T[1 : max_tables + 1].take(
            customers, axis=1
        ) + counts * np.float32(np.log(weights))
        cumulative = np.exp(log_odds - log_odds.max(axis=0)).cumsum(axis=0)
        return 1 + (
            cumulative < cumulative[-1] * rng.random(len(customers), np.float32)
        ).sum(axis=0)

    def _crowded(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ):
        """Sample from a binomial approximation for customer counts beyond the precomputed Stirling numbers.

        The binomial matches the mean and variance at the saddle point of the generating function.
        """
        discount = self.discount
        other_customers = customers - 1
        low = np.full(len(other_customers), -60.0)
        high = np.full(len(other_customers), 60.0)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            odds = np.exp(middle)
            new_table_customers = weights * odds * (1 + odds) ** -discount
            exceeds_target = (
                new_table_customers + (1 - discount) * odds > other_customers
            )
            low = np.where(exceeds_target, low, middle)
            high = np.where(exceeds_target, middle, high)
        mean = weights / discount * -np.expm1(-discount * np.log1p(odds))
        customer_variance = new_table_customers * (1 + (1 - discount) * odds) + (
            1 - discount
        ) * odds * (1 + odds)
        trials = np.clip(
            np.ceil((mean / new_table_customers) ** 2 * customer_variance),
            1,
            other_customers,
        ).astype(np.int64)
        return 1 + rng.binomial(trials, np.minimum(mean / trials, 1))
