"""Historical committee codes and their current replacements.

The publishing job rewrites old three-letter committee codes (a country that
changed name, merged or split) to the code in use today, so that one country
does not appear under two codes across the years.

Two modes exist:

* ``recode_exact``     - whole-value lookup through a map literal, the default.
  Unlisted values, lower-case or padded codes and NULL pass unchanged. It is one
  map lookup per row inside generated code, and it is idempotent.
* ``recode_substring`` - the original behaviour: every step replaces each
  case-sensitive occurrence of its source inside the text, in the listed order,
  so ``GER-1`` becomes ``DEU-1`` and ``ROTA`` becomes ``A``.

For three-character codes both agree, because no target of a step is the source
of a later one except ``IOA``, which maps to itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The recode steps, old>new, in the order the publishing job applies them.
# "ROT>" maps ROT to the empty string; MRI and YUG are listed twice.
RECODE_STEPS_TEXT = """
URS>RUS GDR>DEU FRG>DEU TCH>CZE NED>NLD SUI>CHE EUN>RUS GER>DEU BUL>BGR CRO>HRV
SLO>SVN LAT>LVA GRE>GRC CHI>CHL DEN>DNK ISV>VIR SCG>SRB MON>MCO TPE>TWN RSA>ZAF
MGL>MNG LIB>LBN NEP>NPL IRI>IRN CRC>CRI FIJ>FJI BER>BMU ALG>DZA MAD>MDG POR>PRT
CAY>CYM TOG>TGO ZIM>ZWE IVB>VGB TGA>TON PAR>PRY PHI>PHL PUR>PRI URU>URY ASA>ASM
AHO>CUW YUG>SRB HON>HND GUA>GTM BAH>BHS UAE>ARE NGR>NGA INA>IDN VIE>VNM GRN>GRD
MAS>MYS KSA>SAU KUW>KWT ANG>AGO MRI>MUS MRI>MUS ESA>SLV SAM>WSM SRI>LKA BAR>BRB
BAN>BGD SKN>KNA CGO>COG ZAM>ZMB MYA>MMR CAM>KHM SUD>SDN SEY>SYC NIG>NER TAN>TZA
NCA>NIC BUR>BFA VAN>VUT PLE>PSE HAI>HTI BOT>BWA LES>LSO LBA>LBY ARU>ABW ANT>ATG
GBS>GNB GUI>GIN BRU>BRN BIZ>BLZ MAW>MWI OMA>OMN VIN>VCT GEQ>GNQ BHU>BTN MTN>MRT
GAM>GMB CHA>TCD IOA>IOA ROT> YUG>SRB
"""

#: (old, new) in application order, repeats included.
RECODE_STEPS: list[tuple[str, str]] = [
    tuple(step.split(">", 1)) for step in RECODE_STEPS_TEXT.split()
]

#: old -> new; repeated steps agree, so the dictionary loses nothing.
CODE_MAP: dict[str, str] = dict(RECODE_STEPS)


def code_map_column(mapping: dict[str, str] | None = None) -> Column:
    """The mapping as a Spark map literal."""
    mapping = CODE_MAP if mapping is None else mapping
    return F.create_map(*[F.lit(x) for pair in sorted(mapping.items()) for x in pair])


def recode_exact(code: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Replace a whole code by its current one; anything unlisted passes unchanged."""
    code = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(code_map_column(mapping), code), code)


def recode_substring(code: Column | str,
                     steps: list[tuple[str, str]] | None = None) -> Column:
    """Apply every step as a literal substring replacement, in order."""
    code = F.col(code) if isinstance(code, str) else code
    steps = RECODE_STEPS if steps is None else steps
    return reduce(lambda acc, step: F.replace(acc, F.lit(step[0]), F.lit(step[1])),
                  steps, code)


def recode(code: Column | str, substring: bool = False) -> Column:
    """Recode in the chosen mode (exact lookup unless ``substring``)."""
    return recode_substring(code) if substring else recode_exact(code)


def code_map_values_sql() -> str:
    """The mapping as a SQL ``VALUES`` list of (old, new), for SQL statements of the reports."""
    rows = ", ".join(f"('{old}', '{new}')" for old, new in sorted(CODE_MAP.items()))
    return f"(VALUES {rows})"
