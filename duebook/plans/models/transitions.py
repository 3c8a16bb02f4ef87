"""A Markov chain over the delinquency buckets, fitted to the observed roll rates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.aging import BUCKET_LIMITS, DEFAULTED, SETTLED

HORIZON_MONTHS = 48
STATES = (*BUCKET_LIMITS, DEFAULTED, SETTLED)

_DEFAULTED_INDEX = STATES.index(DEFAULTED)

# Stopping criteria: the longest possible span between two dates, and the convergence tolerance.
_CALENDAR_MONTHS = 12 * 10_000
_PROBABILITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class RollModel:
    """Roll rate model. `moves[i, j]` counts monthly transitions from `STATES[i]` to `STATES[j]`.

    A state with no outgoing transitions is absorbing. Default and settlement are always absorbing.
    """

    moves: np.ndarray

    @classmethod
    def fit(cls, roll_rates: DataFrame) -> "RollModel":
        """Sum transitions across all months, collecting only one count per state pair to the driver."""
        pooled_counts = roll_rates.groupBy("from_bucket", "to_bucket").agg(
            F.sum("n_contracts")
        )
        transition_counts = np.zeros((len(STATES), len(STATES)), dtype=np.int64)
        for from_state, to_state, count in pooled_counts.collect():
            if from_state != DEFAULTED:
                transition_counts[STATES.index(from_state), STATES.index(to_state)] = (
                    count
                )
        return cls(transition_counts)

    def monthly_chances(self) -> np.ndarray:
        """Return the monthly transition probability matrix."""
        row_totals = self.moves.sum(axis=1, keepdims=True)
        return np.where(
            row_totals > 0, self.moves / np.maximum(row_totals, 1), np.eye(len(STATES))
        )

    def default_chances(self, months: int) -> np.ndarray:
        """Return each state's cumulative default probability after 0, 1, ... `months` months."""
        transition_matrix = self.monthly_chances()
        probabilities = [np.eye(len(STATES))[_DEFAULTED_INDEX]]
        for _ in range(months):
            probabilities.append(transition_matrix @ probabilities[-1])
        return np.minimum(np.array(probabilities), self.lifetime_chances()).T

    def whole_curves(self) -> np.ndarray:
        """Return `default_chances` over a horizon long enough for the curves to converge."""
        months = 12
        lifetime_probabilities = self.lifetime_chances()
        while True:
            curves = self.default_chances(months)
            if months >= _CALENDAR_MONTHS or np.all(
                lifetime_probabilities - curves[:, -1] < _PROBABILITY_TOLERANCE
            ):
                return curves
            months *= 2

    def lifetime_chances(self) -> np.ndarray:
        """Return each state's lifetime default probability."""
        transition_matrix = self.monthly_chances()
        # Exclude states that cannot reach default to keep the linear system non-singular.
        can_default = (
            np.linalg.matrix_power(transition_matrix, len(STATES))[:, _DEFAULTED_INDEX]
            > 0
        )
        can_default[_DEFAULTED_INDEX] = False
        transient_matrix = transition_matrix[np.ix_(can_default, can_default)]
        probabilities = np.eye(len(STATES))[_DEFAULTED_INDEX]
        probabilities[can_default] = np.linalg.solve(
            np.eye(len(transient_matrix)) - transient_matrix,
            transition_matrix[can_default, _DEFAULTED_INDEX],
        )
        return np.clip(probabilities, 0, 1)


def lifetime_default_rates(
    roll_rates: DataFrame, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Return cumulative (1 to `months`) and lifetime default probabilities per bucket with transitions."""
    model = RollModel.fit(roll_rates)
    n_transitions = model.moves.sum(axis=1)
    observed_states = np.flatnonzero(n_transitions)
    state_indices = np.repeat(observed_states, months)
    horizons = np.tile(np.arange(1, months + 1), len(observed_states))
    table = {
        "from_bucket": np.array(STATES)[state_indices],
        "horizon_months": horizons.astype(np.int32),
        "n_moves": n_transitions[state_indices],
        "default_chance": model.default_chances(months)[state_indices, horizons],
        "lifetime_chance": model.lifetime_chances()[state_indices],
    }
    return roll_rates.sparkSession.createDataFrame(pa.table(table))
