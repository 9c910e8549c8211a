"""The mixture as a `pyspark.ml` estimator and model, for use in pipelines."""

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasMaxIter,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
    HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col

from tiedmix.errors import InvalidModelError
from tiedmix.functions.gaussian import memberships
from tiedmix.mixture import Formulas, Mixture
from tiedmix.operators.em import (
    DEFAULT_ITERATIONS,
    DEFAULT_TOLERANCE,
    EmSettings,
    fit_mixture,
)
from tiedmix.operators.initialize import fit_from_scratch
from tiedmix.sources.tables import resolve_vector_column


class _MixtureParams(
    HasFeaturesCol,
    HasPredictionCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    formulas = Param(
        Params._dummy(), "formulas", "standard or literal", TypeConverters.toString
    )

    def __init__(self):
        super().__init__()
        self._setDefault(formulas=Formulas.STANDARD.value)

    def _features(self, df: DataFrame) -> Column:
        col_name = self.getFeaturesCol()
        if col_name in df.columns and isinstance(
            df.schema[col_name].dataType, VectorUDT
        ):
            return vector_to_array(col(col_name))
        return resolve_vector_column(df, col_name)


class TiedMixtureModel(Model, _MixtureParams):
    """A fitted mixture. ``transform`` adds each row's memberships and most probable component."""

    trained = Param(
        Params._dummy(), "trained", "the columns of the trained model table"
    )

    @property
    def mixture(self) -> Mixture:
        """The fitted weights, means and covariance."""
        return Mixture.from_row(self.getOrDefault(self.trained))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        formulas = self.getOrDefault(self.formulas)
        probabilities = memberships(self._features(dataset), self.mixture, formulas)
        probability_col = self.getProbabilityCol()
        component = array_position(probability_col, array_max(probability_col)) - 1
        return dataset.withColumn(probability_col, probabilities).withColumn(
            self.getPredictionCol(), component.cast("int")
        )


class TiedMixture(Estimator, _MixtureParams, HasMaxIter, HasTol, HasSeed):
    """Fits a Gaussian mixture with one shared covariance to an array or vector column.

    Accepts any of its params as keyword arguments. If ``initialModel`` is not set, the model is
    initialized from the data.
    """

    k = Param(Params._dummy(), "k", "the number of components", TypeConverters.toInt)
    ridge = Param(
        Params._dummy(), "ridge", "added to each variance", TypeConverters.toFloat
    )
    initialModel = Param(
        Params._dummy(), "initialModel", "a start, as Mixture.as_row() gives it"
    )

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            k=2, ridge=0.0, maxIter=DEFAULT_ITERATIONS, tol=DEFAULT_TOLERANCE, seed=0
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TiedMixtureModel:
        k, formulas, ridge = map(self.getOrDefault, (self.k, self.formulas, self.ridge))
        settings = EmSettings(self.getMaxIter(), self.getTol(), formulas, ridge)
        features = self._features(dataset)
        if self.isSet(self.initialModel):
            initial_model = Mixture.from_row(self.getOrDefault(self.initialModel))
            if initial_model.k != k:
                raise InvalidModelError(
                    f"k is {k}, but the initial model has {initial_model.k} components"
                )
            fit_result = fit_mixture(dataset, features, initial_model, settings)
        else:
            fit_result = fit_from_scratch(
                dataset, features, k, settings, seed=self.getSeed()
            )
        return self._copyValues(TiedMixtureModel()._set(trained=fit_result.as_row()))
