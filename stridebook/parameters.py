"""Business parameters, stored as strings in the key-value table `config`."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridebook.errors import ConfigurationError
from stridebook.functions.numbers import DECIMAL_PATTERN, INT_RANGE, INTEGER_PATTERN
from stridebook.functions.text import WHITE_SPACE

PARAMETER_TYPES = {
    "taux_prime": Decimal,
    "seuil_marche_km": float,
    "seuil_velo_km": float,
    "min_activites_be": int,
    "nb_jours_bienetre": int,
    "fenetre_activites_j": int,
    "params_version": str,
    "adresse_bureau": str,
}


@dataclass(frozen=True)
class Parameters:
    """One version of the benefit rules. Fields are named after their keys in `config`.

    Attributes:
        taux_prime: commuting bonus as a fraction of gross annual salary.
        seuil_marche_km: maximum walking commute distance eligible for the bonus.
        seuil_velo_km: maximum bicycle or scooter commute distance eligible for the bonus.
        min_activites_be: minimum activities within the counting period to earn well-being days.
        nb_jours_bienetre: number of well-being days granted.
        fenetre_activites_j: length of the counting period in days.
        params_version: version label under which results computed with these values are published.
        adresse_bureau: office address, the destination of every commute.
    """

    taux_prime: Decimal = Decimal("0.05")
    seuil_marche_km: float = 15.0
    seuil_velo_km: float = 25.0
    min_activites_be: int = 15
    nb_jours_bienetre: int = 5
    fenetre_activites_j: int = 365
    params_version: str = "v1.0"
    adresse_bureau: str | None = None

    @classmethod
    def read(cls, config: DataFrame) -> "Parameters":
        """Read the known keys of a parameter table; missing keys use their defaults."""
        known_params = config.filter(col("cle").isin(*PARAMETER_TYPES)).select(
            "cle", "valeur"
        )
        return cls.parse(dict(known_params.collect()))

    @classmethod
    def parse(cls, raw_values: Mapping[str, str]) -> "Parameters":
        """Parse strings into typed parameters. Invalid values raise, as a silent default would pay wrong amounts."""
        return cls(
            **{
                key: _parse_parameter(key, raw_value)
                for key, raw_value in raw_values.items()
            }
        )

    @property
    def office(self) -> str:
        """The office address, for jobs that require it. Raises `ConfigurationError` if unset."""
        if self.adresse_bureau is None:
            raise ConfigurationError(
                "parameter 'adresse_bureau' is required to look up commutes"
            )
        return self.adresse_bureau


def _parse_parameter(key: str, raw_value: str) -> Decimal | float | int | str:
    param_type = PARAMETER_TYPES[key]
    if param_type is str:
        return raw_value
    trimmed = (raw_value or "").strip(WHITE_SPACE)
    if param_type is int:
        is_valid = re.fullmatch(INTEGER_PATTERN, trimmed) and int(trimmed) in INT_RANGE
    else:
        is_valid = re.fullmatch(DECIMAL_PATTERN, trimmed) and math.isfinite(
            float(trimmed)
        )
    if not is_valid:
        expected = (
            "a whole number" if param_type is int else "a number with a decimal point"
        )
        raise ConfigurationError(
            f"parameter '{key}' must be {expected}, not {raw_value!r}"
        )
    return param_type(trimmed)
