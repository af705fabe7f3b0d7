"""Device words as coarse device classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device classes for the device mix of a user; other spellings map by their stem.
DEVICE_CLASSES = ["mobile", "desktop", "tablet", "tv"]


def device_class(device: Column) -> Column:
    """Coarse device class of a device word in any case or common spelling."""
    d = F.lower(F.trim(device))
    return (
        F.when(d.isNull(), None)
        .when(d.rlike("mob|móvil|movil|phone"), "mobile")
        .when(d.rlike("desk|pc|computer"), "desktop")
        .when(d.rlike("tab"), "tablet")
        .when(d.rlike("tv"), "tv")
        .otherwise("other")
    )
