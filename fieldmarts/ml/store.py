"""Warehouse persistence for models and their evaluation reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel

from fieldmarts.sources import files
from fieldmarts.sources.warehouse import Release, Snapshot

log = logging.getLogger(__name__)

METRICS = "metrics"


def save_model(models: Release, name: str, model: PipelineModel) -> None:
    model.save(models.reserve(name))


def load_model(models: Snapshot, name: str) -> PipelineModel:
    return PipelineModel.load(models.location(name))


def read_report(models: Snapshot, name: str = METRICS) -> dict:
    return json.loads(
        files.read_text(models.spark, files.join(models.location(name), f"{name}.json"))
    )


def write_report(models: Release, name: str, report: Mapping) -> None:
    text = json.dumps(report, indent=2)
    log.info("%s: %s", name, text)
    files.create_text(
        models.spark, files.join(models.reserve(name), f"{name}.json"), text
    )


def update_metrics(models: Release, sections: Mapping[str, Mapping]) -> None:
    """Upsert metrics into the metrics report, preserving those of models that weren't retrained."""
    report = read_report(models) if METRICS in models else {}
    for section, metrics in sections.items():
        report.setdefault(section, {}).update(metrics)
    write_report(models, METRICS, report)
