"""Batch job settings, loaded from a YAML or JSON file."""

import json
import math
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from tillwatch.schema import ANALYTICS_SCHEMAS

# Aliases accepted in the ``spark`` section of a settings file, mapped to their Spark config keys.
SPARK_OPTION_NAMES = {
    "app_name": "spark.app.name",
    "master": "spark.master",
    "executor_memory": "spark.executor.memory",
    "executor_cores": "spark.executor.cores",
    "shuffle_partitions": "spark.sql.shuffle.partitions",
    "local_temp_dir": "spark.local.dir",
}


def require_positive_int(value: int, name: str) -> None:
    """Raise ``ValueError`` unless the value is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number from 1, got {value!r}")


def require_percentile(value: float) -> None:
    """Raise ``ValueError`` unless the percentile is between 0 and 100, inclusive."""
    if not 0 <= value <= 100:
        raise ValueError(f"percentile must lie from 0 to 100, got {value!r}")


@dataclass(frozen=True)
class DetectionSettings:
    """Spike detection thresholds and the interval length used to bucket failures."""

    spike_threshold: float = 0.9
    std_multiplier: float = 2.0
    percentile: float = 95
    interval_minutes: int = 60

    def __post_init__(self) -> None:
        for name in ("spike_threshold", "std_multiplier", "percentile"):
            value = getattr(self, name)
            if not isinstance(value, int | float) or math.isnan(value):
                raise ValueError(f"{name} must be a number, got {value!r}")
        require_percentile(self.percentile)
        require_positive_int(self.interval_minutes, "interval_minutes")


# Used by the built-in queries and the example settings file.
DEFAULT_DETECTION = DetectionSettings(
    spike_threshold=0.85, std_multiplier=2.5, percentile=95, interval_minutes=60
)


@dataclass(frozen=True)
class Paths:
    """Input and output paths of the batch job. The analytics, indeterminate and findings outputs are optional."""

    parquet_input: str | None = None
    csv_input: str | None = None
    curated_output: str | None = None
    rejected_output: str | None = None
    analytics_output: str | None = None
    indeterminate_output: str | None = None
    findings_output: str | None = None

    @classmethod
    def under(
        cls,
        root: str,
        *,
        parquet_input: str | None = None,
        csv_input: str | None = None,
    ) -> "Paths":
        """Build the default layout, with ``curated``, ``rejected`` and ``analytics`` directories under ``root``."""
        return cls(
            parquet_input,
            csv_input,
            f"{root}/curated",
            f"{root}/rejected",
            f"{root}/analytics",
        )

    def outputs(self) -> dict[str, str | None]:
        """Return the output path of every table a run would write, keyed by table name."""
        output_paths = {
            "curated": self.curated_output,
            "rejected": self.rejected_output,
        }
        if self.indeterminate_output:
            output_paths["indeterminate"] = self.indeterminate_output
        if self.findings_output:
            output_paths["findings"] = self.findings_output
        if self.analytics_output:
            output_paths |= {
                name: f"{self.analytics_output}/{name}" for name in ANALYTICS_SCHEMAS
            }
        return output_paths


@dataclass(frozen=True)
class Settings:
    """Complete configuration for a batch run.

    ``input_partitions`` repartitions the input after reading. The full shuffle is only worthwhile when
    the input is a few non-splittable files, such as gzipped CSV, so it is disabled by default.
    """

    paths: Paths = Paths()
    detection: DetectionSettings = DetectionSettings()
    input_partitions: int | None = None
    spark_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.input_partitions is not None:
            require_positive_int(self.input_partitions, "input_partitions")

    @classmethod
    def from_mapping(cls, sections: Mapping[str, Any]) -> "Settings":
        """Build settings from the ``paths``, ``detection``, ``window`` and ``spark`` sections.

        Missing and null values use their defaults. Unknown keys raise ``ValueError`` so that a typo cannot
        silently fall back to a default. Other sections are ignored, as they may belong to other tools.
        """
        paths, detection, window, spark_conf = (
            {
                key: value
                for key, value in (sections.get(name) or {}).items()
                if value is not None
            }
            for name in ("paths", "detection", "window", "spark")
        )
        if "failed_tx_interval_minutes" in window:
            detection["interval_minutes"] = window.pop("failed_tx_interval_minutes")
        input_partitions = spark_conf.pop("input_partitions", None)
        options = {
            SPARK_OPTION_NAMES.get(key, key): str(value)
            for key, value in spark_conf.items()
        }
        if "spark.local.dir" in options:
            options["spark.local.dir"] = ",".join(
                map(os.path.expanduser, options["spark.local.dir"].split(","))
            )

        unknown_keys = [
            *(key for key in paths if key not in Paths.__dataclass_fields__),
            *(
                key
                for key in detection
                if key not in DetectionSettings.__dataclass_fields__
            ),
            *(key for key in options if not key.startswith("spark.")),
            *window,
        ]
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
        return cls(
            Paths(**paths), DetectionSettings(**detection), input_partitions, options
        )

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Read a local settings file: JSON if its name ends in ``.json``, otherwise YAML."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            return cls.from_mapping(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                "YAML settings need PyYAML; install it or use a .json file"
            ) from error
        return cls.from_mapping(yaml.safe_load(text) or {})
