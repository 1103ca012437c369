SELECT id, school_zone_ind, work_zone_ind, fee FROM checked
