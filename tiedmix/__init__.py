"""Tied-covariance Gaussian mixture models and k-means for Spark tables of vectors."""

import sys

from pyspark import cloudpickle

from tiedmix.errors import ArgumentError, InvalidModelError, MixtureError, TrainingError
from tiedmix.mixture import Formulas, Mixture
from tiedmix.operators.em import EmSettings, Fit, em_step, fit_mixture
from tiedmix.operators.initialize import (
    fit_from_scratch,
    start_from_labels,
    start_from_points,
)
from tiedmix.operators.kmeans import kmeans
from tiedmix.operators.scoring import with_scores
from tiedmix.operators.training import train, train_from_text, train_resumable
from tiedmix.sources.models import load_model, save_model
from tiedmix.sources.text import load_text
from tiedmix.sql import register_functions, register_mixture

__all__ = [
    "ArgumentError",
    "EmSettings",
    "Fit",
    "Formulas",
    "InvalidModelError",
    "Mixture",
    "MixtureError",
    "TrainingError",
    "em_step",
    "fit_from_scratch",
    "fit_mixture",
    "kmeans",
    "load_model",
    "load_text",
    "register_functions",
    "register_mixture",
    "save_model",
    "start_from_labels",
    "start_from_points",
    "train",
    "train_from_text",
    "train_resumable",
    "with_scores",
]

# Serialize the code used by task closures by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
