"""Settings that change cleaning results."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class EtlSettings:
    """Cleaning options.

    allow_null_country_code: when False, a customer without a country code is
        rejected as ``missing_country_code`` before deduplication.
    default_currency: currency given to orders whose currency is missing or blank.
    """

    allow_null_country_code: bool = True
    default_currency: str = "ZAR"


DEFAULT_SETTINGS = EtlSettings()
