"""GTFS-Realtime ``FeedMessage`` message classes, built from the public spec.

The transit feeds speak GTFS-Realtime (protobuf, proto2).  No generated module
is shipped, so the schema is declared here – message names, field names,
numbers and types as published in the specification – and compiled at import
time into a private descriptor pool.  Fields not declared here are kept as
unknown fields by the parser and simply do not appear in JSON output.
"""

from __future__ import annotations

from functools import lru_cache

# protobuf field type codes (descriptor.proto FieldDescriptorProto.Type)
_T = {"double": 1, "float": 2, "int64": 3, "uint64": 4, "int32": 5, "bool": 8, "string": 9,
      "message": 11, "uint32": 13, "enum": 14}
_LABEL = {"optional": 1, "required": 2, "repeated": 3}

PACKAGE = "transit_realtime"

# Enumerations of the specification: name -> [(value name, number), ...]
ENUMS: dict[str, list[tuple[str, int]]] = {
    "FeedHeader.Incrementality": [("FULL_DATASET", 0), ("DIFFERENTIAL", 1)],
    "TripUpdate.StopTimeUpdate.ScheduleRelationship": [
        ("SCHEDULED", 0), ("SKIPPED", 1), ("NO_DATA", 2), ("UNSCHEDULED", 3)],
    "TripUpdate.StopTimeUpdate.StopTimeProperties.DropOffPickupType": [
        ("REGULAR", 0), ("NONE", 1), ("PHONE_AGENCY", 2), ("COORDINATE_WITH_DRIVER", 3)],
    "VehiclePosition.VehicleStopStatus": [("INCOMING_AT", 0), ("STOPPED_AT", 1), ("IN_TRANSIT_TO", 2)],
    "VehiclePosition.CongestionLevel": [
        ("UNKNOWN_CONGESTION_LEVEL", 0), ("RUNNING_SMOOTHLY", 1), ("STOP_AND_GO", 2),
        ("CONGESTION", 3), ("SEVERE_CONGESTION", 4)],
    "VehiclePosition.OccupancyStatus": [
        ("EMPTY", 0), ("MANY_SEATS_AVAILABLE", 1), ("FEW_SEATS_AVAILABLE", 2), ("STANDING_ROOM_ONLY", 3),
        ("CRUSHED_STANDING_ROOM_ONLY", 4), ("FULL", 5), ("NOT_ACCEPTING_PASSENGERS", 6),
        ("NO_DATA_AVAILABLE", 7), ("NOT_BOARDABLE", 8)],
    "Alert.Cause": [
        ("UNKNOWN_CAUSE", 1), ("OTHER_CAUSE", 2), ("TECHNICAL_PROBLEM", 3), ("STRIKE", 4),
        ("DEMONSTRATION", 5), ("ACCIDENT", 6), ("HOLIDAY", 7), ("WEATHER", 8), ("MAINTENANCE", 9),
        ("CONSTRUCTION", 10), ("POLICE_ACTIVITY", 11), ("MEDICAL_EMERGENCY", 12)],
    "Alert.Effect": [
        ("NO_SERVICE", 1), ("REDUCED_SERVICE", 2), ("SIGNIFICANT_DELAYS", 3), ("DETOUR", 4),
        ("ADDITIONAL_SERVICE", 5), ("MODIFIED_SERVICE", 6), ("OTHER_EFFECT", 7), ("UNKNOWN_EFFECT", 8),
        ("STOP_MOVED", 9), ("NO_EFFECT", 10), ("ACCESSIBILITY_ISSUE", 11)],
    "Alert.SeverityLevel": [("UNKNOWN_SEVERITY", 1), ("INFO", 2), ("WARNING", 3), ("SEVERE", 4)],
    "TripDescriptor.ScheduleRelationship": [
        ("SCHEDULED", 0), ("ADDED", 1), ("UNSCHEDULED", 2), ("CANCELED", 3), ("REPLACEMENT", 5),
        ("DUPLICATED", 6), ("DELETED", 7), ("NEW", 8)],
    "VehicleDescriptor.WheelchairAccessible": [
        ("NO_VALUE", 0), ("UNKNOWN", 1), ("WHEELCHAIR_ACCESSIBLE", 2), ("WHEELCHAIR_INACCESSIBLE", 3)],
    "Stop.WheelchairBoarding": [("UNKNOWN", 0), ("AVAILABLE", 1), ("NOT_AVAILABLE", 2)],
}

# Messages of the specification: name -> [(field, number, label, type, type name), ...]
MESSAGES: dict[str, list[tuple[str, int, str, str, str]]] = {
    "FeedMessage": [
        ("header", 1, "required", "message", "FeedHeader"),
        ("entity", 2, "repeated", "message", "FeedEntity")],
    "FeedHeader": [
        ("gtfs_realtime_version", 1, "required", "string", ""),
        ("incrementality", 2, "optional", "enum", "FeedHeader.Incrementality"),
        ("timestamp", 3, "optional", "uint64", ""),
        ("feed_version", 4, "optional", "string", "")],
    "FeedEntity": [
        ("id", 1, "required", "string", ""),
        ("is_deleted", 2, "optional", "bool", ""),
        ("trip_update", 3, "optional", "message", "TripUpdate"),
        ("vehicle", 4, "optional", "message", "VehiclePosition"),
        ("alert", 5, "optional", "message", "Alert"),
        ("shape", 6, "optional", "message", "Shape"),
        ("stop", 7, "optional", "message", "Stop")],
    "TripUpdate": [
        ("trip", 1, "required", "message", "TripDescriptor"),
        ("vehicle", 3, "optional", "message", "VehicleDescriptor"),
        ("stop_time_update", 2, "repeated", "message", "TripUpdate.StopTimeUpdate"),
        ("timestamp", 4, "optional", "uint64", ""),
        ("delay", 5, "optional", "int32", ""),
        ("trip_properties", 6, "optional", "message", "TripUpdate.TripProperties")],
    "TripUpdate.StopTimeEvent": [
        ("delay", 1, "optional", "int32", ""),
        ("time", 2, "optional", "int64", ""),
        ("uncertainty", 3, "optional", "int32", ""),
        ("scheduled_time", 4, "optional", "int64", "")],
    "TripUpdate.StopTimeUpdate": [
        ("stop_sequence", 1, "optional", "uint32", ""),
        ("stop_id", 4, "optional", "string", ""),
        ("arrival", 2, "optional", "message", "TripUpdate.StopTimeEvent"),
        ("departure", 3, "optional", "message", "TripUpdate.StopTimeEvent"),
        ("departure_occupancy_status", 7, "optional", "enum", "VehiclePosition.OccupancyStatus"),
        ("schedule_relationship", 5, "optional", "enum", "TripUpdate.StopTimeUpdate.ScheduleRelationship"),
        ("stop_time_properties", 6, "optional", "message", "TripUpdate.StopTimeUpdate.StopTimeProperties")],
    "TripUpdate.StopTimeUpdate.StopTimeProperties": [
        ("assigned_stop_id", 1, "optional", "string", ""),
        ("stop_headsign", 2, "optional", "string", ""),
        ("pickup_type", 3, "optional", "enum", "TripUpdate.StopTimeUpdate.StopTimeProperties.DropOffPickupType"),
        ("drop_off_type", 4, "optional", "enum", "TripUpdate.StopTimeUpdate.StopTimeProperties.DropOffPickupType")],
    "TripUpdate.TripProperties": [
        ("trip_id", 1, "optional", "string", ""),
        ("start_date", 2, "optional", "string", ""),
        ("start_time", 3, "optional", "string", ""),
        ("shape_id", 4, "optional", "string", ""),
        ("trip_headsign", 5, "optional", "string", ""),
        ("trip_short_name", 6, "optional", "string", "")],
    "VehiclePosition": [
        ("trip", 1, "optional", "message", "TripDescriptor"),
        ("vehicle", 8, "optional", "message", "VehicleDescriptor"),
        ("position", 2, "optional", "message", "Position"),
        ("current_stop_sequence", 3, "optional", "uint32", ""),
        ("stop_id", 7, "optional", "string", ""),
        ("current_status", 4, "optional", "enum", "VehiclePosition.VehicleStopStatus"),
        ("timestamp", 5, "optional", "uint64", ""),
        ("congestion_level", 6, "optional", "enum", "VehiclePosition.CongestionLevel"),
        ("occupancy_status", 9, "optional", "enum", "VehiclePosition.OccupancyStatus"),
        ("occupancy_percentage", 10, "optional", "uint32", ""),
        ("multi_carriage_details", 11, "repeated", "message", "VehiclePosition.CarriageDetails")],
    "VehiclePosition.CarriageDetails": [
        ("id", 1, "optional", "string", ""),
        ("label", 2, "optional", "string", ""),
        ("occupancy_status", 3, "optional", "enum", "VehiclePosition.OccupancyStatus"),
        ("occupancy_percentage", 4, "optional", "int32", ""),
        ("carriage_sequence", 5, "optional", "uint32", "")],
    "Alert": [
        ("active_period", 1, "repeated", "message", "TimeRange"),
        ("informed_entity", 5, "repeated", "message", "EntitySelector"),
        ("cause", 6, "optional", "enum", "Alert.Cause"),
        ("effect", 7, "optional", "enum", "Alert.Effect"),
        ("url", 8, "optional", "message", "TranslatedString"),
        ("header_text", 10, "optional", "message", "TranslatedString"),
        ("description_text", 11, "optional", "message", "TranslatedString"),
        ("tts_header_text", 12, "optional", "message", "TranslatedString"),
        ("tts_description_text", 13, "optional", "message", "TranslatedString"),
        ("severity_level", 14, "optional", "enum", "Alert.SeverityLevel"),
        ("image", 15, "optional", "message", "TranslatedImage"),
        ("image_alternative_text", 16, "optional", "message", "TranslatedString"),
        ("cause_detail", 17, "optional", "message", "TranslatedString"),
        ("effect_detail", 18, "optional", "message", "TranslatedString")],
    "TimeRange": [
        ("start", 1, "optional", "uint64", ""),
        ("end", 2, "optional", "uint64", "")],
    "Position": [
        ("latitude", 1, "required", "float", ""),
        ("longitude", 2, "required", "float", ""),
        ("bearing", 3, "optional", "float", ""),
        ("odometer", 4, "optional", "double", ""),
        ("speed", 5, "optional", "float", "")],
    "TripDescriptor": [
        ("trip_id", 1, "optional", "string", ""),
        ("route_id", 5, "optional", "string", ""),
        ("direction_id", 6, "optional", "uint32", ""),
        ("start_time", 2, "optional", "string", ""),
        ("start_date", 3, "optional", "string", ""),
        ("schedule_relationship", 4, "optional", "enum", "TripDescriptor.ScheduleRelationship"),
        ("modified_trip", 7, "optional", "message", "TripDescriptor.ModifiedTripSelector")],
    "TripDescriptor.ModifiedTripSelector": [
        ("modifications_id", 1, "optional", "string", ""),
        ("affected_trip_id", 2, "optional", "string", ""),
        ("start_time", 3, "optional", "string", ""),
        ("start_date", 4, "optional", "string", "")],
    "VehicleDescriptor": [
        ("id", 1, "optional", "string", ""),
        ("label", 2, "optional", "string", ""),
        ("license_plate", 3, "optional", "string", ""),
        ("wheelchair_accessible", 4, "optional", "enum", "VehicleDescriptor.WheelchairAccessible")],
    "EntitySelector": [
        ("agency_id", 1, "optional", "string", ""),
        ("route_id", 2, "optional", "string", ""),
        ("route_type", 3, "optional", "int32", ""),
        ("trip", 4, "optional", "message", "TripDescriptor"),
        ("stop_id", 5, "optional", "string", ""),
        ("direction_id", 6, "optional", "uint32", "")],
    "TranslatedString": [
        ("translation", 1, "repeated", "message", "TranslatedString.Translation")],
    "TranslatedString.Translation": [
        ("text", 1, "required", "string", ""),
        ("language", 2, "optional", "string", "")],
    "TranslatedImage": [
        ("localized_image", 1, "repeated", "message", "TranslatedImage.LocalizedImage")],
    "TranslatedImage.LocalizedImage": [
        ("url", 1, "required", "string", ""),
        ("media_type", 2, "required", "string", ""),
        ("language", 3, "optional", "string", "")],
    "Shape": [
        ("shape_id", 1, "optional", "string", ""),
        ("encoded_polyline", 2, "optional", "string", "")],
    "Stop": [
        ("stop_id", 1, "optional", "string", ""),
        ("stop_code", 2, "optional", "message", "TranslatedString"),
        ("stop_name", 3, "optional", "message", "TranslatedString"),
        ("tts_stop_name", 4, "optional", "message", "TranslatedString"),
        ("stop_desc", 5, "optional", "message", "TranslatedString"),
        ("stop_lat", 6, "optional", "float", ""),
        ("stop_lon", 7, "optional", "float", ""),
        ("zone_id", 8, "optional", "string", ""),
        ("stop_url", 9, "optional", "message", "TranslatedString"),
        ("parent_station", 11, "optional", "string", ""),
        ("stop_timezone", 12, "optional", "string", ""),
        ("wheelchair_boarding", 13, "optional", "enum", "Stop.WheelchairBoarding"),
        ("level_id", 14, "optional", "string", ""),
        ("platform_code", 15, "optional", "message", "TranslatedString")],
}


def _file_descriptor():
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FileDescriptorProto(name="feedpulse_gtfs_realtime.proto", package=PACKAGE,
                                             syntax="proto2")
    protos: dict[str, object] = {}

    def container(path: str):
        # top-level message or nested message proto for a dotted name
        parts = path.split(".")
        proto = protos.get(parts[0])
        if proto is None:
            proto = fdp.message_type.add(name=parts[0])
            protos[parts[0]] = proto
        for i in range(1, len(parts)):
            key = ".".join(parts[: i + 1])
            child = protos.get(key)
            if child is None:
                child = proto.nested_type.add(name=parts[i])
                protos[key] = child
            proto = child
        return proto

    for name in MESSAGES:
        container(name)
    for name, values in ENUMS.items():
        owner, enum_name = name.rsplit(".", 1)
        enum = container(owner).enum_type.add(name=enum_name)
        for value_name, number in values:
            enum.value.add(name=value_name, number=number)
    for name, fields in MESSAGES.items():
        msg = container(name)
        for field, number, label, ftype, tname in fields:
            f = msg.field.add(name=field, number=number, label=_LABEL[label], type=_T[ftype])
            if tname:
                f.type_name = f".{PACKAGE}.{tname}"
    return fdp


@lru_cache(maxsize=1)
def feed_message_class():
    """The ``FeedMessage`` class (compiled once per process)."""
    from google.protobuf import descriptor_pool, message_factory

    pool = descriptor_pool.DescriptorPool()
    pool.Add(_file_descriptor())
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{PACKAGE}.FeedMessage"))
