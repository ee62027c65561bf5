"""Versioned model storage in the warehouse. Like a table, a model is written to a new directory and then published."""

from __future__ import annotations

import uuid

from pyspark.ml import Model

from tallyhouse.sources import files
from tallyhouse.sources.tables import Warehouse


def _list_versions(warehouse: Warehouse, name: str) -> list[str]:
    return files.list_names(
        warehouse.spark, warehouse.folder("models", name, "versions")
    )


def store_model(warehouse: Warehouse, name: str, model: Model) -> None:
    """Publish ``model`` as the latest version of ``name``. Earlier versions are retained."""
    artifact_id = uuid.uuid4().hex
    model.write().session(warehouse.spark).save(
        warehouse.folder("models", name, "data", artifact_id)
    )
    pointer_path = warehouse.folder(
        "models", name, "versions", f"{len(_list_versions(warehouse, name)) + 1:010d}"
    )
    files.create_text(warehouse.spark, pointer_path, artifact_id)


def load_model(warehouse: Warehouse, name: str, model_class: type[Model]) -> Model:
    """Load the latest published version of ``name``."""
    versions = _list_versions(warehouse, name)
    if not versions:
        raise LookupError(f"No model {name} has been trained in {warehouse.path}.")
    artifact_id = files.read_text(
        warehouse.spark, warehouse.folder("models", name, "versions", versions[-1])
    )
    return (
        model_class.read()
        .session(warehouse.spark)
        .load(warehouse.folder("models", name, "data", artifact_id))
    )
