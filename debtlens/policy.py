"""Business parameters of the affordability rules, kept in one frozen object.

Every operator reads its thresholds, domains and labels from a ``Policy`` so a
deployment can change the floor or the band edges without touching code. The
label and reason values are the published codes that downstream reports and
dashboards filter on, so they are data, not prose.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    # Minimum monthly income that is always protected from repayment.
    floor: Decimal = Decimal("1200.00")

    # Commitment bands: (inclusive upper bound in percent, label), lowest first,
    # then the label for everything above the last bound or unknown.
    bands: tuple[tuple[float, str], ...] = ((20.0, "0-20%"), (40.0, "20-40%"), (60.0, "40-60%"))
    top_band: str = "acima de 60%"

    # Accepted creditor categories after folding.
    creditor_types: tuple[str, ...] = ("banco", "cartao", "varejo", "servico_publico")
    # Category spellings folded onto an accepted category.
    creditor_type_aliases: tuple[tuple[str, str], ...] = (("cartão", "cartao"),)

    # Departments the summary is expected to hold after folding.
    departments: tuple[str, ...] = ("FINANCAS", "SAUDE", "EDUCACAO")
    # Accented capitals folded in department names, and their plain letters.
    accent_from: str = "ÁÀÃÂÉÊÍÓÔÕÚÜÇ"
    accent_to: str = "AAAAEEIOOOUUC"

    # Reference-period formats, tried in this order.
    period_formats: tuple[str, ...] = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd")

    # Quarantine reason codes for forms, in the order they are tested.
    form_reasons: tuple[str, ...] = (
        "servidor_id_ausente",
        "mes_referencia_invalido",
        "renda_invalida",
        "despesa_basica_invalida",
    )
    # Quarantine reason codes for debts, in the order they are tested.
    debt_reasons: tuple[str, ...] = (
        "divida_id_ausente",
        "servidor_id_ausente",
        "divida_id_duplicado",
        "saldo_invalido",
        "parcela_invalida",
        "tipo_credor_invalido",
    )

    # Report day of the monthly report.
    report_day: str = "2026-08-01"
    # Debt id that marks the rows added for a time-travel demonstration.
    marker_debt_id: str = "REC-TIME-TRAVEL"

    # Tolerance, in money units, of the allocation-bounds check.
    allocation_tolerance: float = 0.01

    band_labels: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "band_labels", tuple(lbl for _, lbl in self.bands) + (self.top_band,))


DEFAULT_POLICY = Policy()
