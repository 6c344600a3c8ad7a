"""Recursive indicators, where each value depends on the previous one. Computation can resume from any bar."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np


@dataclass
class ExponentialSmoother:
    """Exponential moving average with smoothing factor ``rate``, seeded with the mean of the first ``warm_up`` values.

    ``seen`` and ``level`` hold all of its state. During warm-up, ``level`` is the running sum.
    """

    rate: float
    warm_up: int = 1
    seen: int = 0
    level: float = 0.0

    def advance(self, values: np.ndarray) -> np.ndarray:
        """Return the average after each value, or NaN during warm-up. NaN inputs are skipped and yield NaN."""
        averages = np.full(len(values), np.nan)
        valid_idx = np.flatnonzero(~np.isnan(values))
        warm_up_remaining = max(self.warm_up - self.seen, 0)
        warm_up_idx = valid_idx[:warm_up_remaining]
        update_idx = valid_idx[warm_up_remaining:]
        for value in values[warm_up_idx].tolist():
            self.level += value
        if warm_up_remaining and len(warm_up_idx) == warm_up_remaining:
            averages[warm_up_idx[-1]] = self.level = self.level / self.warm_up
        rate = self.rate
        levels = list(
            accumulate(
                values[update_idx].tolist(),
                lambda acc, x: acc + rate * (x - acc),
                initial=self.level,
            )
        )
        averages[update_idx] = levels[1:]
        self.seen, self.level = self.seen + len(valid_idx), levels[-1]
        return averages


class RecursiveIndicators:
    """Incrementally compute any of ``ema``, ``dema``, ``ema_seeded``, ``dema_seeded`` and ``rsi`` for one stock."""

    def __init__(self, columns: Sequence[str], span: int, rsi_period: int):
        settings = {
            "ema": (2 / (span + 1), 1),
            "ema_seeded": (2 / (span + 1), span),
            "rsi": (1 / rsi_period, rsi_period),
        }
        if unknown := [
            name for name in columns if name.replace("dema", "ema") not in settings
        ]:
            raise ValueError(
                f"There is no recursive indicator named {', '.join(unknown)}"
            )
        self.columns = columns
        self.last_close = np.nan
        # Each base indicator uses two smoothers: an EMA and the EMA of that EMA, or gains and losses for RSI.
        base_names = dict.fromkeys(name.replace("dema", "ema") for name in columns)
        self._pairs = {
            name: (
                ExponentialSmoother(*settings[name]),
                ExponentialSmoother(*settings[name]),
            )
            for name in base_names
        }
        self.smoothers = [
            smoother for pair in self._pairs.values() for smoother in pair
        ]

    def advance(self, closes: np.ndarray) -> dict[str, np.ndarray]:
        """Process the next batch of closes and return each indicator's values, with NaN where undefined."""
        values = {}
        for name, (first, second) in self._pairs.items():
            if name == "rsi":
                values[name] = self._relative_strength(closes, first, second)
            else:
                values[name] = first.advance(closes)
                if f"d{name}" in self.columns:
                    values[f"d{name}"] = 2 * values[name] - second.advance(values[name])
        return {name: values[name] for name in self.columns}

    def _relative_strength(
        self,
        closes: np.ndarray,
        gains: ExponentialSmoother,
        losses: ExponentialSmoother,
    ) -> np.ndarray:
        """Compute Wilder's RSI: the smoothed gain as a percentage of smoothed gain plus loss."""
        is_valid = ~np.isnan(closes)
        close_history = np.append(self.last_close, closes[is_valid])
        self.last_close = float(close_history[-1])
        changes = np.full(len(closes), np.nan)
        changes[is_valid] = np.diff(close_history)
        gain = gains.advance(np.maximum(changes, 0))
        loss = losses.advance(np.maximum(-changes, 0))
        return 100 * np.divide(
            gain, gain + loss, out=np.full(len(closes), np.nan), where=gain + loss > 0
        )
