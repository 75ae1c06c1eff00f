"""Names and conventions of a sample-metadata catalog.

Every operator takes its column names from one frozen :class:`CatalogConfig`
so that a catalog with different key, group or form names can reuse the
library unchanged.  The defaults describe the record export that this
package was written for.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Level:
    """One level of the entity hierarchy audited for consistency.

    ``key`` is the id column of the level, ``forms`` the dictionary forms whose
    fields describe the level, and ``ignored`` the id columns that are fetched
    with the level but never compared (parents and children).  ``labels`` are
    columns of the shared forms that name the entity elsewhere, so each entity has one.
    """

    key: str
    forms: tuple[str, ...]
    ignored: tuple[str, ...]
    labels: tuple[str, ...] = ()


# Forms every level shares: the record key form and the id form.
SHARED_FORMS = ("rep_entry_ids", "rep_ids")

# Levels of the hierarchy subject -> biospecimen -> assay material -> record.
DEFAULT_LEVELS = {
    "subject_id": Level(
        "subject_id",
        SHARED_FORMS + ("rep_duo", "rep_patient", "outcomes"),
        ("ext_biospecimen_id", "biospecimen_id", "assay_material_id", "molecular_id"),
    ),
    "biospecimen_id": Level(
        "biospecimen_id",
        SHARED_FORMS + ("rep_specimen_acquisition", "biomarkersleukemia"),
        ("subject_id", "ext_biospecimen_id", "assay_material_id", "molecular_id"),
        ("ext_biospecimen_id",),
    ),
    "assay_material_id": Level(
        "assay_material_id",
        SHARED_FORMS + ("rep_laboratory",),
        ("subject_id", "biospecimen_id", "ext_biospecimen_id", "molecular_id"),
    ),
}

# Annotation types a field may carry in the dictionary's field_annotation.
ANNOTATION_TYPES = ("submission", "study", "subject", "biospecimen", "assaymaterial", "genomics")

# Id columns of the four entity types and the form each id must have.
ID_FORMATS = {
    "molecular_id": r"^M[0-9]{8,}\z",
    "subject_id": r"^S[0-9]+\z",
    "biospecimen_id": r"^B[0-9]+\z",
    "assay_material_id": r"^A[0-9]+\z",
}


@dataclass(frozen=True)
class CatalogConfig:
    """Column names and conventions shared by all operators."""

    key: str = "molecular_id"
    group: str = "redcap_data_access_group"
    status_suffix: str = "_complete"
    membership_prefix: str = "data_is_"
    id_prefix: str = "M"
    id_digits: int = 8
    exempt_category: str = "Bioinformatics"
    harmonized_form_pattern: str = "rep"
    levels: dict = field(default_factory=lambda: dict(DEFAULT_LEVELS))
    id_formats: dict = field(default_factory=lambda: dict(ID_FORMATS))
    annotation_types: tuple[str, ...] = ANNOTATION_TYPES

    def level(self, name: str) -> Level:
        if name not in self.levels:
            raise ValueError(
                f"unknown level {name!r}; choose one of {sorted(self.levels)}"
            )
        return self.levels[name]


DEFAULT = CatalogConfig()
