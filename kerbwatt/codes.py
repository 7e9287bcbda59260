"""Register code values and the SQL predicates that filter on them."""

# Vehicle register: status, class and ownership.
IS_ACTIVE = "status = 2"
IS_CAR = "vehicle_class = 'PB'"
IS_LEASED = "leased = 1"
IS_PRIVATE = "owner_id IS NOT NULL"
IS_COMPANY_OWNED = "owner_id IS NULL"

# Vehicle register: fuel codes and the labels of electrified vehicles.
FUEL_NONE = 0
FUEL_ELECTRIC = 3
LABEL_ELECTRIC = "EL"
LABEL_PLUGIN_HYBRID = "LADDHYBRID"
LABEL_HYBRID = "ELHYBRID"

# Housing register: dwelling type prefixes for flats, special housing and houses.
PREFIX_FLAT = "FLER"
PREFIX_SPECIAL = "SPEC"
PREFIX_HOUSE = "SMAHUS"

# Powertrains after classification.
IS_BEV = "powertrain = 'BEV'"
IS_PHEV = "powertrain = 'PHEV'"
IS_PLUGIN = "powertrain IN ('BEV', 'PHEV')"

# Column prefixes for the two plug-in powertrains.
PLUGINS = ("bev", "phev")
