FROM good_documents
