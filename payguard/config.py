"""Rule parameters.

Defaults are the production rule set; every job takes a config so that
thresholds can change without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RuleConfig:
    # Largest normal amount per transaction type; anything above is flagged.
    amount_limits: tuple[tuple[str, float], ...] = (
        ("PURCHASE", 100_000.0),
        ("WITHDRAWAL", 50_000.0),
        ("TRANSFER", 300_000.0),
        ("PAYMENT", 80_000.0),
        ("REFUND", 30_000.0),
    )
    # High-risk countries, spelled as the payloads spell them.
    deny_countries: tuple[str, ...] = ("Russia", "North Korea", "Iran", "Belarus")
    # Cash withdrawals above this amount at an ATM fire the velocity rule.
    atm_channel: str = "ATM"
    atm_limit: float = 40_000.0
    # Amounts below this are typical of card testing.
    card_testing_below: float = 1.0


@dataclass(frozen=True)
class HistoryConfig:
    velocity_minutes: int = 5
    velocity_limit: int = 5
    travel_km: float = 500.0
    travel_hours: float = 2.0
    zscore_days: int = 30
    zscore_limit: float = 3.0
    home_km: float = 500.0


@dataclass(frozen=True)
class StreamConfig:
    # Broker addresses, "host:port" separated by commas.
    bootstrap_servers: str | None = None
    topic: str = "raw-transactions"
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    trigger_seconds: int = 10
    watermark: str = "10 minutes"
    max_offsets_per_trigger: int | None = None
    max_files_per_trigger: int | None = None
    kafka_options: dict = field(default_factory=dict)


DEFAULT_RULES = RuleConfig()
DEFAULT_HISTORY = HistoryConfig()
