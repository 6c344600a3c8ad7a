"""Model specs: a model's features, target, data split and hyperparameters."""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from closebell.functions.vocabulary import HEADERS, NEXT_CLOSE_HEADERS
from closebell.sources.schemas import BAR_FEATURES

# Features derived from the bar date.
DATE_PARTS = {
    "year": "year(bar_date)",
    "month": "month(bar_date)",
    "day": "day(bar_date)",
    "weekday": "weekday(bar_date)",
    "day_of_year": "dayofyear(bar_date)",
}

_HEADER_TO_COLUMN = {header: name for name, header in HEADERS.items()} | dict.fromkeys(
    NEXT_CLOSE_HEADERS, "next_close"
)


@dataclass(frozen=True)
class ModelSpec:
    """A validated model spec. A model without hidden layers is linear and is solved in closed form."""

    file_name: str
    as_json: str
    model_type: str
    features: tuple[str, ...]
    target: str
    split: str
    percentages: tuple[int, ...]
    hidden_sizes: tuple[int, ...]
    dropouts: tuple[float, ...]
    penalty: float
    epochs: int
    batch_size: int
    learning_rate: float
    patience: int
    gradient_limit: float

    def __post_init__(self):
        if errors := list(self._faults()):
            raise ValueError(
                f"Invalid model spec {self.file_name}: {'; '.join(errors)}"
            )

    def _faults(self) -> Iterator[str]:
        features = set(self.features)
        if not (isinstance(self.model_type, str) and self.model_type):
            yield "the model needs a type"
        if not features <= {*BAR_FEATURES, *DATE_PARTS}:
            yield f"inputs must be among bar_date, {', '.join(BAR_FEATURES)}"
        if not 0 < len(self.features) == len(features):
            yield "there must be inputs, none of them twice"
        if self.target not in ("next_close", "close_px"):
            yield "the target must be next_close or close_px"
        if self.target == "close_px" and features & {"close_px", "diff"}:
            yield "close_px and diff give away a close_px target"
        if self.split not in ("datetime", "random"):
            yield "the split must be datetime or random"
        if (
            len(self.percentages) != 3
            or min(self.percentages) <= 0
            or sum(self.percentages) != 100
        ):
            yield "the split needs three positive shares that add up to 1"
        counts = (self.epochs, self.batch_size, self.patience, *self.hidden_sizes)
        if not all(isinstance(count, int) and count > 0 for count in counts):
            yield "epochs, batch size, early stop and layer sizes must be positive whole numbers"
        if not all(0 <= rate < 1 for rate in self.dropouts):
            yield "dropout must lie in [0, 1)"
        if not (
            0 < self.learning_rate < math.inf and 0 < self.gradient_limit < math.inf
        ):
            yield "learning rate and gradient limit must be positive"
        if not 0 <= self.penalty < math.inf:
            yield "the penalty must not be negative"


def load_spec(name_or_path: str) -> ModelSpec:
    """Load a spec from a local JSON or YAML file, or by name from this package's ``specs`` directory."""
    bundled_file = resources.files(__package__) / "specs" / f"{name_or_path}.json"
    file = bundled_file if bundled_file.is_file() else Path(name_or_path)
    if not file.is_file():
        raise FileNotFoundError(f"There is no model spec {name_or_path}")
    text = file.read_text(encoding="utf-8")
    if file.name.endswith(".json"):
        return parse_spec(json.loads(text), file.name)
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "YAML specs need PyYAML; install it or write the spec as JSON"
        ) from error
    return parse_spec(yaml.safe_load(text), file.name)


def parse_spec(config: dict, file_name: str) -> ModelSpec:
    """Build a spec from a config dict. Column names may be in English or German."""
    try:
        (target,) = map(_resolve_column_name, config["output_features"])
        inputs = [_resolve_column_name(feature) for feature in config["input_features"]]
        training = config.get("training", {})
        split = config.get("preprocessing", {}).get("split", {})
        layers = config["model"].get("layers", [])
        if training.get("optimizer", {}).get("type", "adam") != "adam":
            raise ValueError("the only optimizer is adam")
        fields = {
            "model_type": config["model"]["type"],
            "features": tuple(
                part
                for name in inputs
                for part in (DATE_PARTS if name == "bar_date" else [name])
            ),
            "split": split.get("type", "datetime"),
            "percentages": tuple(
                round(100 * fraction)
                for fraction in split.get("probabilities", (0.7, 0.15, 0.15))
            ),
            "hidden_sizes": tuple(layer["fc_size"] for layer in layers),
            "dropouts": tuple(float(layer.get("dropout", 0)) for layer in layers),
            "penalty": float(training.get("regularization_lambda", 0)),
            "epochs": training.get("epochs", 100),
            "batch_size": training.get("batch_size", 64),
            "learning_rate": float(training.get("learning_rate", 0.0005)),
            "patience": training.get("early_stop", 5),
            "gradient_limit": float(training.get("gradient_limit", 0.5)),
        }
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise ValueError(f"Invalid model spec {file_name}: {error!r}") from error
    return ModelSpec(
        file_name=file_name,
        as_json=json.dumps(config, default=str),
        target=target,
        **fields,
    )


def _resolve_column_name(feature: dict) -> str:
    return _HEADER_TO_COLUMN.get(feature["name"], feature["name"])
