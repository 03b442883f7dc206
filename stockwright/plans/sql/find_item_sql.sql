${find_item}
