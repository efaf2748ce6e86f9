"""English descriptions for incident types from a type glossary.

The glossary holds one row per incident type with its French description and
its English text; types whose description marks them as no longer used are
retired and dropped before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Description that marks a type retired after the 2016 dispatch-algorithm update.
RETIRED_DESCRIPTION = "Type qui n'est plus utilisé à la suite de la mise à jour de l'algorithme en 2016"


def translate_types(incidents: DataFrame, glossary: DataFrame,
                    retired_description: str = RETIRED_DESCRIPTION) -> DataFrame:
    """Incidents with ``description`` and ``desc_english`` of their type; a
    type absent from the glossary (or retired) gets nulls.  The glossary is
    one row per type; adaptive execution broadcasts it when it is small."""
    active = (glossary.where(~F.col("description").eqNullSafe(F.lit(retired_description)))
              .dropDuplicates(["incident_type_desc"])
              .select("incident_type_desc", "description", "desc_english"))
    return incidents.join(active, "incident_type_desc", "left")
