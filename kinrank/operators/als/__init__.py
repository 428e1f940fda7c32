"""Matrix factorisation by alternating least squares (Zhou et al., 2008; Hu, Koren and Volinsky, 2008)."""

from kinrank.operators.als.model import EXPLICIT, IMPLICIT, AlsSettings, FactorModel
from kinrank.operators.als.training import Trainer, fit, fold_in, passes

__all__ = [
    "EXPLICIT",
    "IMPLICIT",
    "AlsSettings",
    "FactorModel",
    "Trainer",
    "fit",
    "fold_in",
    "passes",
]
