"""Estimator and model wrappers for using the mapper in a ``pyspark.ml`` Pipeline."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from labelwright.operators.mapper import (
    DEFAULT_TRAINING,
    Mapper,
    TrainingSettings,
    train_mapper,
)
from labelwright.sources.bundles import BundleStore, bundle_names


class LabelMapperModel(Model, MLReadable, MLWritable):
    """Adds the output columns of ``Mapper.map_labels`` to a DataFrame with ``scope_id`` and ``input_label``."""

    def __init__(self, mapper: Mapper):
        super().__init__()
        self.mapper = mapper

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.mapper.map_labels(dataset)

    def write(self) -> MLWriter:
        """Return a writer that saves the model as a directory of bundles."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader that loads a model saved with ``write``."""
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: LabelMapperModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        BundleStore(self.sparkSession, f"{path}/bundles").save(
            self.model.mapper, bundle_names(self.model.mapper)
        )
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)


class _ModelReader(MLReader):
    def load(self, path: str) -> LabelMapperModel:
        store = BundleStore(self.sparkSession, f"{path}/bundles")
        if not store.exists():
            raise FileNotFoundError(f"No model has been stored at {path}.")
        return LabelMapperModel(store.load())


class LabelMapper(Estimator[LabelMapperModel]):
    """Fits a gate and a matcher for each scope in a label table, using the dictionaries in ``targets``."""

    def __init__(
        self, targets: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
    ):
        super().__init__()
        self.targets = targets
        self.settings = Param(self, "settings", "how both stages are trained")
        self._set(settings=settings)

    def _fit(self, dataset: DataFrame) -> LabelMapperModel:
        return LabelMapperModel(
            train_mapper(dataset, self.targets, self.getOrDefault(self.settings))
        )
