"""Path and parameter configuration for the batch job."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from pathlib import Path, PurePosixPath
from typing import Any

from shoplens.sources.schemas import MAIN_TABLES


@dataclass(frozen=True)
class Parameters:
    """Tunable batch parameters. ``top_n_per_category`` limits both the overall and the per-category best sellers."""

    as_of: date = field(default_factory=date.today)
    trending_days: int = 7
    top_n_per_category: int = 10
    top_k_pairs: int = 5
    top_clv_percent: float = 5

    def __post_init__(self) -> None:
        for name in ("trending_days", "top_n_per_category", "top_k_pairs"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, got {getattr(self, name)}"
                )
        if not 0 <= self.top_clv_percent <= 100:
            raise ValueError(
                f"top_clv_percent must lie between 0 and 100, got {self.top_clv_percent}"
            )


@dataclass(frozen=True)
class BatchConfig:
    """Configuration for a batch run.

    Attributes:
        inputs: CSV file, directory or glob for each main table.
        outputs: Output directory for each dataset. Only the listed datasets are computed.
        csv_options: Spark CSV reader options, applied on top of the feed defaults.
    """

    inputs: Mapping[str, str]
    outputs: Mapping[str, str]
    params: Parameters = field(default_factory=Parameters)
    csv_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if set(self.inputs) != set(MAIN_TABLES):
            raise ValueError(
                f"the inputs must be {', '.join(MAIN_TABLES)}, got {', '.join(self.inputs)}"
            )
        paths = [
            PurePosixPath(path)
            for path in (*self.inputs.values(), *self.outputs.values())
        ]
        for output_dir in self.outputs.values():
            if sum(path.is_relative_to(output_dir) for path in paths) > 1:
                raise ValueError(
                    f"every dataset needs a folder of its own, since a run replaces all of {output_dir}"
                )

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> BatchConfig:
        """Build a config from the ``data`` (``<table>_csv``), ``output``, ``params`` and ``csv_options`` sections."""
        if missing := {"data", "output"} - set(settings):
            raise ValueError(f"missing sections: {', '.join(sorted(missing))}")
        params = dict(settings.get("params") or {})
        if unknown := set(params) - {
            param_field.name for param_field in fields(Parameters)
        }:
            raise ValueError(f"unknown parameters: {', '.join(sorted(unknown))}")
        if isinstance(params.get("as_of"), str):
            params["as_of"] = date.fromisoformat(params["as_of"])
        inputs = {
            name.removesuffix("_csv"): path for name, path in settings["data"].items()
        }
        return cls(
            inputs,
            settings["output"],
            Parameters(**params),
            settings.get("csv_options") or {},
        )

    @classmethod
    def from_file(cls, path: str) -> BatchConfig:
        """Load a config from a JSON or YAML file. YAML requires PyYAML."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            return cls.from_mapping(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ImportError(
                "reading YAML takes PyYAML; install it or write the configuration as JSON"
            ) from error
        return cls.from_mapping(yaml.safe_load(text))
